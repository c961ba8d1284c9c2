"""Read a dataset: a directory with one ``{table}.parquet`` per log, file set and typed table."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridelake import schemas
from stridelake.filesystem import qualify_path
from stridelake.functions.paths import FILE_EXTENSIONS, day_from_path

_SCHEMAS = {
    "activity_feed": schemas.FEED_SCHEMA,
    "detail_responses": schemas.RESPONSES_SCHEMA,
    "fit_downloads": schemas.DOWNLOADS_SCHEMA,
    "summary_files": schemas.JSON_FILES_SCHEMA,
    "detail_files": schemas.JSON_FILES_SCHEMA,
    "fit_files": schemas.BINARY_FILES_SCHEMA,
    "heart_zones": schemas.HEART_ZONES_SCHEMA,
    **schemas.TYPED_TABLE_SCHEMAS,
}

FILE_TABLES = {
    schemas.SUMMARIES: "summary_files",
    schemas.DETAILS: "detail_files",
    schemas.RECORDINGS: "fit_files",
}


@dataclass(frozen=True)
class ServiceLogs:
    """Response logs from the fitness service: summary listings, detail documents and recordings."""

    feed: DataFrame
    responses: DataFrame
    downloads: DataFrame


@dataclass(frozen=True)
class IndexableLogs(ServiceLogs):
    """Service logs with stable row IDs, which allow a lake to index them."""

    name: str


def load(spark: SparkSession, dataset_dir: str, table: str) -> DataFrame:
    """Load one table of a dataset using its declared schema."""
    return spark.read.schema(_SCHEMAS[table]).parquet(f"{dataset_dir}/{table}.parquet")


def load_logs(spark: SparkSession, dataset_dir: str) -> IndexableLogs:
    """Load a dataset's three service logs, identified by a hash of its fully qualified path."""
    return IndexableLogs(
        feed=load(spark, dataset_dir, "activity_feed"),
        responses=load(spark, dataset_dir, "detail_responses"),
        downloads=load(spark, dataset_dir, "fit_downloads"),
        name=hashlib.sha256(qualify_path(spark, dataset_dir).encode()).hexdigest()[:16],
    )


def load_files(spark: SparkSession, dataset_dir: str, category: str) -> DataFrame:
    """Load a category's raw files and add ``day``, skipping other extensions such as backups."""
    files_df = load(spark, dataset_dir, FILE_TABLES[category])
    path = col("path")
    return files_df.where(path.endswith(FILE_EXTENSIONS[category])).withColumn(
        "day", day_from_path(path)
    )
