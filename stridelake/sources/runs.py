"""Job metadata stored as one small Parquet directory per run."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stridelake.filesystem import find_last_sequence_number
from stridelake.operators.shape import conform_to_schema, empty_frame


@dataclass(frozen=True)
class RunLog:
    """A log of rows per run, with IDs from 1. Rewriting a run overwrites it, so retries are safe.

    Compaction is tiered: every ``fan_in``-th run merges the runs since the previous compaction at
    its tier and reduces them with ``fold``. The number of directories read is thus logarithmic in
    the number of runs. Files are sorted by ``sort_by`` so that filters on it skip most pages.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame]
    sort_by: Sequence[str]
    fan_in: int = 16

    def last(self) -> int:
        """Return the ID of the last successfully written run."""
        return find_last_sequence_number(
            self.spark, lambda run_id: f"{self._folder(run_id)}/_SUCCESS"
        )

    def read(self, last: int, after: int = 0) -> DataFrame:
        """Read the rows of the runs up to and including ``last``."""
        paths = []
        while last > after:
            paths.append(self._folder(last))
            last -= self._span(last)
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, run_id: int, df: DataFrame) -> None:
        """Write a run's rows, merging in earlier runs when compaction is due."""
        df = conform_to_schema(df, self.schema)
        if (span := self._span(run_id)) > 1:
            df = conform_to_schema(
                self.fold(df.union(self.read(run_id - 1, run_id - span))), self.schema
            )
        writer = (
            df.hint("rebalance")
            .sortWithinPartitions(*self.sort_by)
            .write.mode("overwrite")
        )
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer_with_marker.parquet(self._folder(run_id))

    def _span(self, run_id: int) -> int:
        """Return the number of runs covered by this run's directory."""
        return (
            1
            if run_id % self.fan_in
            else self.fan_in * self._span(run_id // self.fan_in)
        )

    def _folder(self, run_id: int) -> str:
        return f"{self.path}/run-{run_id}"
