"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from stridelake.lake import Lake
from stridelake.schemas import LONG, struct_of
from stridelake.session import session_defaults
from stridelake.sources.versioned import VersionedTable

# State is never evicted, so store it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job defined by a transformation, a micro-batch writer and a result reader.

    Progress and state are checkpointed inside the lake. After a failure Spark replays the last
    micro-batch with the same ID, so :meth:`write_batch` must be idempotent.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, lake: Lake):
        self.lake = lake
        self.folder = f"{lake.root}/live/{self.name}"

    def table_by_batch(
        self, name: str, keys: list[str], **columns: DataType
    ) -> VersionedTable:
        """Return a job table that resolves each key to its row from the latest ``batch``."""
        schema = struct_of(**columns, batch=LONG)
        return self.lake.versioned(
            f"{self.folder}/{name}", schema, keys, order=["batch"]
        )

    def append(self, table: VersionedTable, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize a micro-batch once and append it to a table from :meth:`table_by_batch`."""
        with self.lake.scratch(self.name) as scratch:
            table.write(
                scratch.materialize(batch_df).withColumn("batch", lit(batch_id))
            )

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from the job's input streams."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all rows processed so far."""

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. Without a trigger, process all available data and stop."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self.write_batch)
        )
        with session_defaults(self.lake.spark, _STATE_SETTINGS):
            return writer.start()
