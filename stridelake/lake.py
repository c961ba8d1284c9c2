"""Storage layout and table accessors for the data lake.

::

    {root}/accounts/*/bronze/...     raw files, one per account and day or per recording
    {root}/raw/{category}            raw tables of complete records, partitioned by day
    {root}/claims/{category}         stored records that an ingest has listed
    {root}/changes/{category}        change log of what each load added, removed and claimed
    {root}/manifests/{category}      source files copied into the raw tables
    {root}/feeds/{name}              feed rows by local date
    {root}/silver/{table}            typed tables, partitioned by month
    {root}/lineage/{table}           source files and month partitions of each activity
    {root}/quarantine/{name}         rejected rows and files, with reasons
    {root}/live/{job}                tables and checkpoints of the streaming jobs
    {root}/sync                      progress of the scheduled sync
    {root}/_scratch                  intermediate results of running jobs
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from stridelake.filesystem import exists, glob, qualify_path, touch
from stridelake.schemas import (
    INT,
    LONG,
    RAW_TABLE_SCHEMAS,
    SAMPLE_KEY,
    STRING,
    TYPED_TABLE_SCHEMAS,
    struct_of,
)
from stridelake.scratch import ScratchDirectory, create_result_scratch_dir
from stridelake.sources.partitioned import (
    BucketedDayTable,
    BucketedMonthTable,
    BucketTable,
    DayTable,
    MonthTable,
)
from stridelake.sources.records import CLAIMS_SCHEMA, MARKER_SCHEMA, RawTable
from stridelake.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

_DEFAULT_STREAM_BUCKETS = 4


class Lake:
    """A data lake on any filesystem accessible to the Spark session.

    Set ``file_root`` if the raw files are stored elsewhere, such as in a read-only archive.

    For a large lake, set ``buckets`` at creation to about one per gigabyte of daily raw data. Each
    raw day partition and each streaming table is split into that many buckets, so reads and vacuum
    rewrites touch only the relevant ones. The bucket count is persisted with the lake.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_root: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.file_root = qualify_path(spark, file_root or root)
        self.buckets = self._settle_buckets(buckets)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch space, with the same lifetime as other results."""
        return cls(spark, create_result_scratch_dir(spark, "lake").path)

    def scratch(self, label: str) -> ScratchDirectory:
        """Return a scratch directory under the lake root, accessible to all executors."""
        return ScratchDirectory(self.spark, label, f"{self.root}/_scratch")

    def raw(self, category: str) -> RawTable:
        """Return the raw table for a category."""
        schema = StructType([*RAW_TABLE_SCHEMAS[category], *MARKER_SCHEMA])
        args = self.spark, f"{self.root}/raw/{category}", schema
        return RawTable(
            (
                BucketedDayTable(*args, buckets=self.buckets)
                if self.buckets
                else DayTable(*args)
            ),
            MonthTable(self.spark, f"{self.root}/claims/{category}", CLAIMS_SCHEMA),
            f"{self.root}/changes/{category}",
        )

    def typed(self, name: str) -> MonthTable:
        """Return one of the three typed (silver) tables by name."""
        schema = TYPED_TABLE_SCHEMAS[name]
        sort_cols = [column for column in SAMPLE_KEY if column in schema.names]
        return MonthTable(
            self.spark, f"{self.root}/silver/{name}", schema, sort_by=sort_cols
        )

    def versioned(
        self,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
        active_versions: VersionedTable | None = None,
    ) -> VersionedTable:
        """Return a bucketed table of appended versions, partitioned by ``month`` if present."""
        bucketed_schema = StructType([*schema, *struct_of(bucket=INT)])
        table_cls = BucketedMonthTable if "month" in schema.names else BucketTable
        table = table_cls(self.spark, path, bucketed_schema, sort_by=keys)
        buckets = self.buckets or _DEFAULT_STREAM_BUCKETS
        return VersionedTable(
            table, [*keys, *table.levels[:-1]], order, buckets, active_versions
        )

    def streamed(self, name: str) -> VersionedTable:
        """Return the streaming table for ``fit_records`` or ``activity_metrics``.

        Device samples store their source file ``path``. Chart samples store their ``response_id``
        and are active only while it is the latest response for the activity. ``arrival`` is the
        sequence number of the batch that ingested the row.
        """
        base_path = f"{self.root}/live/{name}"
        metadata = struct_of(path=STRING, arrival=LONG)
        documents = None
        if name == "activity_metrics":
            metadata = struct_of(response_id=LONG, arrival=LONG)
            doc_schema = StructType([*struct_of(activity_id=LONG), *metadata])
            documents = self.versioned(
                f"{base_path}/documents", doc_schema, ["activity_id"], metadata.names
            )
        schema = StructType([*TYPED_TABLE_SCHEMAS[name], *metadata])
        return self.versioned(
            f"{base_path}/table", schema, SAMPLE_KEY, metadata.names, documents
        )

    def quarantine(self, name: str, df: DataFrame, run_id: str) -> int:
        """Quarantine rows and return their count. Reusing a ``run_id`` overwrites its rows."""
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        observed_df.write.mode("overwrite").parquet(
            f"{self.root}/quarantine/{name}/run={run_id}"
        )
        row_count = observation.get["rows"]
        if row_count:
            logger.warning("%s: %d set aside in quarantine/%s", run_id, row_count, name)
        return row_count

    def quarantined(self, name: str) -> DataFrame:
        """Read the rows quarantined under ``name``, with the ``run`` that wrote each one."""
        return self.spark.read.parquet(f"{self.root}/quarantine/{name}")

    def _settle_buckets(self, requested: int | None) -> int | None:
        markers = glob(self.spark, f"{self.root}/_buckets-*")
        stored = int(markers[0].rpartition("-")[2]) if markers else None
        if requested in (None, stored):
            return stored
        if stored or any(
            exists(self.spark, f"{self.root}/{name}") for name in ("raw", "live")
        ):
            raise ValueError(
                f"the buckets of {self.root} can be chosen only while it is new"
            )
        touch(self.spark, f"{self.root}/_buckets-{requested}")
        return requested
