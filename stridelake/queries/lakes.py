"""Create temporary lakes seeded from a dataset."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from stridelake.lake import Lake
from stridelake.operators.shape import union_relaxed
from stridelake.plans.compaction import store_files
from stridelake.schemas import CATEGORIES, TYPED_TABLE_SCHEMAS
from stridelake.sources.datasets import FILE_TABLES, load, load_files
from stridelake.sources.export import write_tree


def lake_with_tree(
    spark: SparkSession, folder: str, categories: Sequence[str] = CATEGORIES
) -> Lake:
    """Create a lake with the dataset's raw files as a directory tree, including leftover files."""
    lake = Lake.temporary(spark)
    files = union_relaxed(
        load(spark, folder, FILE_TABLES[category]).select(
            "path", col("content").cast("binary")
        )
        for category in categories
    )
    write_tree(files, lake.root)
    return lake


def lake_with_raw_tables(
    spark: SparkSession, folder: str, categories: Sequence[str] = CATEGORIES
) -> Lake:
    """Create a lake with raw tables loaded from the dataset's raw files."""
    lake = Lake.temporary(spark)
    for category in categories:
        store_files(lake, category, load_files(spark, folder, category))
    return lake


def lake_with_typed_tables(
    spark: SparkSession, folder: str, tables: Sequence[str] = tuple(TYPED_TABLE_SCHEMAS)
) -> Lake:
    """Create a lake with the dataset's typed tables, partitioned by month."""
    lake = Lake.temporary(spark)
    for name in tables:
        lake.typed(name).replace(load(spark, folder, name))
    return lake
