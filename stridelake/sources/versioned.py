"""Merge-on-read tables that store upserts as appended row versions.

Writes are idempotent, and their cost is proportional to the size of the change. A partition is
compacted to drop superseded versions only once accumulated writes make up a significant share of
its read cost, so compaction also stays proportional to the changes.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from stridelake.operators.dedup import keep_last
from stridelake.sources.partitioned import WRITE_ID_PATTERN, Partition, PartitionedTable

# Estimated cost of opening a file, in bytes. Spark uses the same value to plan scans.
_FILE_OPEN_COST_BYTES = 4 << 20
_MAX_OVERHEAD_RATIO = 0.25


@dataclass(frozen=True)
class VersionedTable:
    """A table deduplicated on ``keys`` at read time, keeping the latest row by ``order``.

    ``stored`` is partitioned by ``bucket``, a hash of the first key; any other partition columns
    must be keys. If ``in_force`` is set, a row must also match that table on all of its columns.
    """

    stored: PartitionedTable
    keys: Sequence[str]
    order: Sequence[str]
    buckets: int
    in_force: "VersionedTable | None" = None
    max_writes: int = 16

    def write(self, df: DataFrame, dedup_order: Sequence[str] = ()) -> set[Partition]:
        """Append row versions and return the affected partitions.

        With ``dedup_order``, only the latest row per key is written, reusing the write's shuffle.
        """
        df = self._bucketed(df)
        if dedup_order:
            dedup_keys = list(dict.fromkeys([*self.stored.levels, *self.keys]))
            df = keep_last(df.repartitionByRange(*dedup_keys), dedup_keys, dedup_order)
        affected = self.stored.append_and_locate(df)
        if to_compact := [
            partition for partition in affected if self._is_crowded(partition)
        ]:
            self.compact(to_compact)
        return affected

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        among: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return current rows from the versions ``among`` selects. Key filters are pushed down."""
        latest_df = keep_last(
            among(self.stored.read(partitions)).drop("bucket"), self.keys, self.order
        )
        return self._still_in_force(latest_df, partitions, among)

    def candidates(self, among: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Like :meth:`read` without deduplication, for callers that rank versions themselves."""
        return self._still_in_force(
            among(self.stored.read()).drop("bucket"), None, among
        )

    def compact(self, partitions: Collection[Partition] | None = None) -> None:
        """Rewrite the given partitions (all by default), keeping only current rows."""
        partitions = self.stored.partitions() if partitions is None else partitions
        self.stored.replace_partitions(
            self._bucketed(self.read(partitions)), partitions
        )

    def _still_in_force(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None,
        among: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if not self.in_force:
            return df
        valid_df = self.in_force.read(self.in_force._same_buckets(partitions), among)
        return df.join(valid_df, valid_df.columns, "left_semi").select(df.columns)

    def _is_crowded(self, partition: Partition) -> bool:
        cost_by_write = Counter()
        for name, size in self.stored.files(partition).items():
            cost_by_write[WRITE_ID_PATTERN.match(name)[1]] += (
                size + _FILE_OPEN_COST_BYTES
            )
        cost_threshold = max(cost_by_write.values()) * (1 + _MAX_OVERHEAD_RATIO)
        return (
            len(cost_by_write) > self.max_writes
            and cost_by_write.total() > cost_threshold
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64(self.keys[0]), lit(self.buckets))
        return df.withColumn("bucket", bucket.cast("int"))

    def _same_buckets(
        self, other_partitions: Collection[Partition] | None
    ) -> list[Partition] | None:
        if other_partitions is None:
            return None
        buckets = {partition[-1] for partition in other_partitions}
        return [
            partition
            for partition in self.stored.partitions()
            if partition[-1] in buckets
        ]
