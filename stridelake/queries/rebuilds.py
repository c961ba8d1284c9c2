"""Rebuild typed tables from a dataset's raw files or logs, and query stored tables with SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, lit

from stridelake.analytics import inventory
from stridelake.lake import Lake
from stridelake.operators.shape import union_relaxed
from stridelake.plans import sql
from stridelake.plans.ingest import ingest
from stridelake.plans.lineage import Lineage
from stridelake.plans.rebuild import build_from_files, rebuild
from stridelake.queries.lakes import lake_with_tree, lake_with_typed_tables
from stridelake.schemas import (
    DETAILS,
    RECORDINGS,
    SOURCE_CATEGORY_BY_TABLE,
    SUMMARIES,
    TYPED_TABLE_SCHEMAS,
)
from stridelake.sources.datasets import load_files, load_logs

ACTIVITIES_BY_TYPE_SQL = """
    SELECT activity_type,
           count(*) AS n,
           row_number() OVER (ORDER BY count(*) DESC, activity_type NULLS LAST) AS place
    FROM activities
    GROUP BY 1
    ORDER BY place
"""

TOTALS_BY_TYPE_SQL = """
    WITH charted AS (SELECT activity_id, count(*) AS n FROM activity_metrics GROUP BY activity_id),
         recorded AS (SELECT activity_id, count(*) AS n FROM fit_records GROUP BY activity_id)
    SELECT activity_type,
           count(*) AS activity_count,
           sum(distance_m) AS distance_m,
           coalesce(sum(charted.n), 0) AS metric_samples,
           coalesce(sum(recorded.n), 0) AS fit_samples
    FROM activities
    LEFT JOIN charted USING (activity_id)
    LEFT JOIN recorded USING (activity_id)
    GROUP BY activity_type
"""


def rebuild_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the ``activities`` table from all stored summary files."""
    return _rebuild_and_read(spark, folder, SUMMARIES, "activities")


def rebuild_activity_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the ``activity_metrics`` table from all stored detail files."""
    return _rebuild_and_read(spark, folder, DETAILS, "activity_metrics")


def rebuild_fit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the ``fit_records`` table from all stored recordings."""
    return _rebuild_and_read(spark, folder, RECORDINGS, "fit_records")


def rebuild_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all three typed tables and return totals for each month partition written."""
    lake = lake_with_tree(spark, folder)
    rebuild(lake)
    return inventory.month_totals(
        {name: lake.typed(name).read() for name in TYPED_TABLE_SCHEMAS}
    )


def build_from_file_list(spark: SparkSession, folder: str) -> DataFrame:
    """Build each table in oldest-first and newest-first file order; return activity checksums."""
    lake, results = lake_with_tree(spark, folder), []
    for name, category in SOURCE_CATEGORY_BY_TABLE.items():
        files = load_files(spark, folder, category).select("modified_at", "path")
        for order_name, direction in (("oldest_first", asc), ("newest_first", desc)):
            sort_columns = [direction("modified_at"), direction("path")]
            build_result = build_from_files(lake, name, files, sort_columns)
            checksums = inventory.checksums(name, build_result.rows, ["activity_id"])
            results.append(checksums.select(lit(order_name).alias("list_order"), "*"))
    return union_relaxed(results)


def file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each summary file to its activities and their output month partitions."""
    lake = lake_with_tree(spark, folder, [SUMMARIES])
    rebuild(lake, ["activities"])
    return Lineage(lake, "activities").trace()


def feed_to_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the logs into an empty lake, rebuild, and total activities and samples by sport."""
    lake = Lake.temporary(spark)
    ingest(lake, load_logs(spark, folder), date.min, date.max)
    rebuild(lake)
    return sql.run_sql(lake, TOTALS_BY_TYPE_SQL, include_empty=True)


def run_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Store the activities and count them by type with SQL, most frequent first."""
    return sql.run_sql(
        lake_with_typed_tables(spark, folder, ["activities"]), ACTIVITIES_BY_TYPE_SQL
    )


def _rebuild_and_read(
    spark: SparkSession, folder: str, category: str, table: str
) -> DataFrame:
    lake = lake_with_tree(spark, folder, [category])
    rebuild(lake, [table])
    return lake.typed(table).read()
