"""Ingest a dataset's service logs on top of its stored files and report on the raw tables."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    octet_length,
    parse_json,
    sha2,
    size,
    to_date,
)

from stridelake.functions.json_values import as_number, as_text, get_field, members
from stridelake.lake import Lake
from stridelake.operators.shape import evaluate_once, report_frame, union_relaxed
from stridelake.plans.compaction import (
    compact,
    current_records,
    daily_record_counts,
    stored_keys,
)
from stridelake.plans.feed_index import FeedIndex
from stridelake.plans.ingest import ingest, ingest_by_month
from stridelake.plans.retirement import plan_retirement
from stridelake.plans.revisions import revised_records
from stridelake.plans.rollback import roll_back
from stridelake.plans.transforms import parse_payloads
from stridelake.queries.lakes import lake_with_raw_tables, lake_with_tree
from stridelake.schemas import (
    CATEGORIES,
    DETAIL_JSON_SCHEMA,
    DETAILS,
    LONG,
    RAW_KEY,
    RECORDINGS,
    SUMMARIES,
    STRING,
    struct_of,
)
from stridelake.scratch import materialize, create_result_scratch_dir
from stridelake.sources.datasets import load, load_logs


def describe_summaries(summaries: DataFrame) -> DataFrame:
    """Add each raw summary's ``activity_name``, ``distance_m`` and top-level ``field_count``."""
    record = col("record")
    return evaluate_once(summaries, "record", parse_json("payload")).withColumns(
        {
            "activity_name": as_text(get_field(record, "activityName")),
            "distance_m": as_number(get_field(record, "distance")),
            "field_count": size(members(record)),
        }
    )


def ingest_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all listed summaries and return the current row per account, day and activity id."""
    summaries = describe_summaries(_ingest_and_read(spark, folder, SUMMARIES))
    return summaries.select(*RAW_KEY, "activity_name", "distance_m", "field_count")


def ingest_details(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each listed activity's details and summarise every stored document's structure."""

    def array_size_or_zero(field: str) -> Column:
        return coalesce(array_size(f"record.{field}"), lit(0))

    return parse_payloads(
        _ingest_and_read(spark, folder, DETAILS), DETAIL_JSON_SCHEMA
    ).select(
        *RAW_KEY,
        array_size_or_zero("metricDescriptors").alias("descriptor_count"),
        array_size_or_zero("activityDetailMetrics").alias("sample_count"),
        get("record.activityDetailMetrics", 0)["metrics"].alias("first_sample"),
    )


def ingest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each listed activity's recording once; return all stored recordings' size and hash."""
    return _ingest_and_read(spark, folder, RECORDINGS).select(
        *RAW_KEY,
        octet_length("content").cast("long").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
        col("seq").isNotNull().alias("is_new"),
    )


def ingest_range(
    spark: SparkSession,
    folder: str,
    since: str = "2025-01-01",
    until: str | None = "2025-02-28",
) -> DataFrame:
    """Ingest a date range and return the reported count and stored key count per category."""
    lake = lake_with_raw_tables(spark, folder)
    counts = ingest(lake, load_logs(spark, folder), since, until)
    reported_counts = report_frame(
        spark, counts.items(), struct_of(category=STRING, reported=LONG)
    )
    stored_counts = (
        stored_keys(lake).groupBy("category").agg(count("*").alias("stored_keys"))
    )
    return reported_counts.join(stored_counts, "category", "left").fillna(0)


def ingest_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the full feed twice and compare snapshots to count the keys each run changed."""
    lake = lake_with_raw_tables(spark, folder)
    logs = load_logs(spark, folder)
    snapshots = [materialize(stored_keys(lake))]
    for _ in range(2):
        ingest(lake, logs, date.min, date.max)
        snapshots.append(materialize(stored_keys(lake)))

    all_categories = spark.tvf.explode(lit(list(CATEGORIES))).toDF("category")
    compared_keys = union_relaxed(
        after.join(
            before.withColumnRenamed("digest", "before"), ["category", *RAW_KEY], "left"
        )
        .unionByName(all_categories, allowMissingColumns=True)
        .withColumn("run", lit(run))
        for run, (before, after) in enumerate(pairwise(snapshots), start=1)
    )
    return compared_keys.groupBy("run", "category").agg(
        (count("digest") - count("before")).alias("keys_added"),
        count_if(col("digest") != col("before")).alias("keys_replaced"),
        count("digest").alias("stored_keys"),
    )


def ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed to the stored summaries in monthly batches and return the ledger."""
    lake = lake_with_raw_tables(spark, folder, [SUMMARIES])
    return ingest_by_month(lake, load(spark, folder, "activity_feed"))


def compact_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the raw file tree into raw tables and count their records by day."""
    lake = lake_with_tree(spark, folder)
    compact(lake)
    return daily_record_counts(lake)


def claimed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest on top of the file tree and list the claimed records.

    Claimed records are retained even if their source files are deleted. ``confirmed_by`` is the
    sequence number of the log row that equals the record, or null if the key was only listed.
    """
    lake = lake_with_tree(spark, folder)
    ingest(lake, load_logs(spark, folder), date.min, date.max)
    return union_relaxed(
        lake.raw(category)
        .claims.read()
        .select(
            lit(category).alias("category"), *RAW_KEY, col("seq").alias("confirmed_by")
        )
        for category in CATEGORIES
    )


def retirable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest on top of the file tree and count records retained or lost by deleting each file."""
    lake = lake_with_tree(spark, folder)
    ingest(lake, load_logs(spark, folder), date.min, date.max)
    return plan_retirement(lake, create_result_scratch_dir(spark, "retirement"))


def revised_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed and list the changed fields of each previously stored summary."""
    revised = revised_records(
        _build_ingested_lake(spark, folder, SUMMARIES), SUMMARIES, after=1
    )
    return revised.drop("before", "payload")


def summary_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed and return the change feed of added, removed and claimed summaries."""
    changes = (
        _build_ingested_lake(spark, folder, SUMMARIES).raw(SUMMARIES).changes(after=1)
    )
    return changes.select("change", *RAW_KEY, "position", "seq")


def vacuum_raw_days(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed, vacuum all replaced summaries and report each rewritten day."""
    rewritten_days = (
        _build_ingested_lake(spark, folder, SUMMARIES).raw(SUMMARIES).vacuum()
    )
    return rewritten_days.select(
        to_date("day").alias("day"), "records_kept", "records_dropped"
    )


def roll_back_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed, roll it back and return the stored summaries, flagging restored ones."""
    lake = _build_ingested_lake(spark, folder, SUMMARIES)
    roll_back(lake, SUMMARIES, to=1)
    return describe_summaries(lake.raw(SUMMARIES).read()).select(
        *RAW_KEY, "position", "distance_m", (col("landing") > 1).alias("was_restored")
    )


def index_feed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the summaries and return the feed index's row count per local day."""
    lake = Lake.temporary(spark)
    logs = load_logs(spark, folder)
    ingest(lake, logs, date.min, date.max, [SUMMARIES])
    return FeedIndex(lake, logs.name).days()


def _build_ingested_lake(spark: SparkSession, folder: str, category: str) -> Lake:
    """Build a lake for one category by committing its stored files first, then the full feed."""
    lake = lake_with_raw_tables(spark, folder, [category])
    ingest(lake, load_logs(spark, folder), date.min, date.max, [category])
    return lake


def _ingest_and_read(spark: SparkSession, folder: str, category: str) -> DataFrame:
    """Ingest one category from the full feed and return the current record for each key."""
    return current_records(_build_ingested_lake(spark, folder, category), category)
