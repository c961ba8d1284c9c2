"""Parquet tables with Hive-style partitioning by month, day or bucket.

Atomic changes use a partition *swap*. New rows are first written to a hidden staging directory. The
swap commits by publishing a single marker file that names that directory and the partitions to
replace. Only then are those partitions truncated and the staged files moved in. A failure before
the commit leaves the table unchanged. After the commit, readers take any files not yet moved from
the staging directory, and the next writer completes the move. Concurrent writers are not supported.
"""

import re
import secrets
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any, ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    lpad,
    month,
    pmod,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from stridelake.filesystem import (
    count_files,
    exists,
    file_sizes,
    glob,
    hadoop_path,
    find_last_sequence_number,
    move_data,
    publish_json,
    read_json,
    touch,
)
from stridelake.operators.shape import conform_to_schema, empty_frame

# A partition's values as they appear in its directory names, such as ("2025", "01").
Partition = tuple[str, ...]

# Spark includes the same UUID in the names of all files from one write.
WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Above this many directories, Spark launches a job to list them in parallel.
_FOLDER_COUNT_THRESHOLD = 32


class StagingArea(NamedTuple):
    """An empty staging ``table`` for a swap's new rows, and its commit metadata (``note``)."""

    table: "PartitionedTable"
    note: dict[str, Any]


@dataclass(frozen=True)
class _PartitionSwap:
    number: int = 0
    staged: str = ""
    replaced: Sequence[Sequence[str]] = ()
    note: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class PartitionedTable(ABC):
    """A table with one directory level per partition column in ``levels``.

    If ``sort_by`` is set, rows are sorted by it within each partition, which clusters an activity's
    samples for compression, data skipping and map-side aggregation.
    """

    spark: SparkSession
    path: str
    schema: StructType
    sort_by: Sequence[str] = ()

    levels: ClassVar[tuple[str, ...]]

    def partitions(self) -> set[Partition]:
        """Return the table's current partitions."""
        stored_partitions = self._stored(len(self.levels))
        swap = self._last_swap()
        if staging_table := self._staged(swap):
            return stored_partitions - self._outgoing(swap) | staging_table.partitions()
        return stored_partitions

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partitions of ``rows``. Date range and bucket count bound the result."""
        distinct_df = rows.select(*self._partition_columns()).distinct()
        return set(map(tuple, distinct_df.select(*self.folder_names()).collect()))

    def belongs_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that matches rows in any of ``partitions``."""
        return concat_ws("/", *self.folder_names()).isin(
            ["/".join(p) for p in partitions]
        )

    def folder_names(self) -> list[Column]:
        """Return a row's partition values as one string column per level."""
        return [
            coalesce(value.cast("string"), lit(_NULL_PARTITION_VALUE)).alias(level)
            for level, value in zip(self.levels, self._level_values())
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A table that was never written is empty.

        A partition spec that omits the bucket matches all buckets.
        """
        df = self._read_stored(partitions)
        swap = self._last_swap()
        if staging_table := self._staged(swap):
            return df.where(~self.belongs_in(self._outgoing(swap))).union(
                staging_table.read(partitions)
            )
        return df

    def note(self) -> dict[str, Any]:
        """Return the commit metadata of the latest swap."""
        return self._last_swap().note

    def files(self, partition: Partition) -> dict[str, int]:
        """Return the size in bytes of each data file in a partition, keyed by file name."""
        return file_sizes(self.spark, f"{self._folder(partition)}/*.parquet")

    def append_and_locate(self, rows: DataFrame) -> set[Partition]:
        """Append rows without modifying existing files and return the partitions written to."""
        return self._write(rows)[1]

    def append(self, rows: DataFrame) -> int:
        """Append rows without modifying existing files and return the row count."""
        return self._write(rows)[0]

    def carry_over(self, rows: DataFrame) -> int:
        """Like :meth:`append`, but without a shuffle, for rows read from a table with the same layout."""
        return self._write(rows, is_placed=True)[0]

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[Partition]
    ) -> int:
        """Atomically overwrite ``partitions`` with ``rows`` and return the row count.

        ``rows`` may be derived from those same partitions. Other partitions are unchanged.
        """
        with self.swap(partitions) as staging:
            return staging.table.append(rows)

    def replace(self, rows: DataFrame) -> int:
        """Atomically overwrite the whole table with ``rows`` and return the row count."""
        return self.replace_partitions(rows, self.partitions())

    @contextmanager
    def swap(self, partitions: Collection[Partition] = ()) -> Iterator[StagingArea]:
        """Atomically commit the rows staged in the block, replacing ``partitions`` if any are given."""
        last_swap = self._last_swap()
        staging_name = f"_staged-{uuid.uuid4().hex}"
        swap = _PartitionSwap(
            last_swap.number + 1, staging_name, sorted(map(list, partitions))
        )
        filesystem, staging_dir = hadoop_path(self.spark, f"{self.path}/{staging_name}")
        filesystem.mkdirs(staging_dir)
        try:
            yield StagingArea(
                replace(self, path=f"{self.path}/{staging_name}"), swap.note
            )
            # Finish the previous swap only now, because the block may read the files this moves.
            self._finish(last_swap)
        except BaseException:
            filesystem.delete(staging_dir, True)
            raise
        publish_json(self.spark, self._marker(swap.number), asdict(swap))
        self._finish(swap)
        filesystem.delete(staging_dir, True)

    def _marker(self, number: int, kind: str = "json") -> str:
        return f"{self.path}/_swaps/{number}.{kind}"

    def _last_swap(self) -> _PartitionSwap:
        number = find_last_sequence_number(self.spark, self._marker)
        return (
            _PartitionSwap(**read_json(self.spark, self._marker(number)))
            if number
            else _PartitionSwap()
        )

    def _staged(self, swap: _PartitionSwap) -> Self | None:
        """Return the staging table of an unfinished swap, or ``None`` if there is none."""
        path = f"{self.path}/{swap.staged}"
        return (
            replace(self, path=path)
            if swap.staged and exists(self.spark, path)
            else None
        )

    def _outgoing(self, swap: _PartitionSwap) -> set[Partition]:
        """Return the replaced partitions that may still contain stale rows from before the swap."""
        if swap.replaced and not exists(
            self.spark, self._marker(swap.number, "cleared")
        ):
            return set(map(tuple, swap.replaced))
        return set()

    def _finish(self, swap: _PartitionSwap) -> None:
        if staging_table := self._staged(swap):
            if stale_partitions := self._outgoing(swap):
                self._clear(stale_partitions)
                touch(self.spark, self._marker(swap.number, "cleared"))
            move_data(self.spark, staging_table.path, self.path)

    def _clear(self, partitions: set[Partition]) -> None:
        """Truncate partitions, a whole year or month at a time when none of it is retained."""
        stored_partitions = self._stored(len(self.levels))
        depths = range(1, len(self.levels) + 1)
        retained_prefixes = {
            partition[:depth]
            for partition in stored_partitions - partitions
            for depth in depths
        }
        prefixes_to_clear = {
            next(
                partition[:depth]
                for depth in depths
                if partition[:depth] not in retained_prefixes
            )
            for partition in stored_partitions & partitions
        }
        for prefix in sorted(prefixes_to_clear):
            if count_files(self.spark, self._folder(prefix)):
                self._overwrite_with_nothing(prefix)

    def _overwrite_with_nothing(self, prefix: Partition) -> None:
        view = f"partitions_{uuid.uuid4().hex}"
        levels = self.levels[len(prefix) - 1 :]
        schema_ddl = ", ".join(f"{name} string" for name in ("unused", *levels))
        reader = self.spark.read.schema(schema_ddl).option(
            "partitionOverwriteMode", "static"
        )
        reader.parquet(self._folder(prefix[:-1])).createTempView(view)
        partition_spec = ", ".join([f"{levels[0]} = :value", *levels[1:]])
        placeholders = ["''"] * len(levels)
        empty_query = f"SELECT {', '.join(placeholders)} WHERE false"
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) {empty_query}",
                args={"value": prefix[-1]},
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def _read_stored(self, partitions: Collection[Partition] | None) -> DataFrame:
        # Listing whole months is faster than listing many day partitions, unless they are bucketed.
        depth = min(len(self.levels), 2)
        list_by_month = (
            len(partitions or ()) > _FOLDER_COUNT_THRESHOLD
            and "bucket" not in self.levels
        )
        if partitions is None:
            prefixes = self._stored(depth)
        else:
            requested_prefixes = {
                tuple(p[:depth] if list_by_month else p) for p in partitions
            }
            prefixes = {
                prefix
                for prefix in requested_prefixes
                if exists(self.spark, self._folder(prefix))
            }
        if not prefixes:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*map(self._folder, sorted(prefixes))).select(
            *self.schema.names
        )
        return df.where(self.belongs_in(partitions)) if list_by_month else df

    def _stored(self, depth: int) -> set[Partition]:
        return {
            tuple(
                segment.partition("=")[2] for segment in directory.split("/")[-depth:]
            )
            for directory in glob(self.spark, self._folder(("*",) * depth))
        }

    def _folder(self, partition: Partition) -> str:
        segments = [f"{level}={value}" for level, value in zip(self.levels, partition)]
        return "/".join([self.path, *segments])

    def _partition_columns(self) -> list[str]:
        return [name for name in self.levels if name in self.schema.names]

    @abstractmethod
    def _level_values(self) -> list[Column]:
        """Return the partition value expression for each level."""

    def _write(
        self, rows: DataFrame, is_placed: bool = False
    ) -> tuple[int, set[Partition]]:
        self._finish(self._last_swap())
        rows = conform_to_schema(rows, self.schema)
        columns = [*rows.drop(*self.levels).columns, *self.folder_names()]
        # In every branch, large partitions are split across tasks and small ones produce few files.
        if is_placed:
            output_df = rows.select(columns).sortWithinPartitions(
                *self.levels, *self.sort_by
            )
        elif self.sort_by:
            output_df = rows.orderBy(*self._partition_columns(), *self.sort_by).select(
                columns
            )
        else:
            output_df = rows.select(columns).hint("rebalance", *self.levels)
        observation = Observation()
        observed_df = output_df.observe(
            observation,
            count("*").alias("rows"),
            collect_set(concat_ws("/", *self.levels)).alias("partitions"),
        )
        # With the default attempt ID, the commit would publish files left over from a killed append.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        writer = observed_df.write.mode("append").options(**attempt_options)
        writer.partitionBy(*self.levels).parquet(self.path)
        metrics = observation.get
        return metrics["rows"], {
            tuple(name.split("/")) for name in metrics["partitions"]
        }


class MonthTable(PartitionedTable):
    """A table partitioned by its nullable integer columns ``year`` and ``month``."""

    levels = ("year", "month")

    def _level_values(self) -> list[Column]:
        return [col("year"), lpad("month", 2, "0")]


class BucketedMonthTable(MonthTable):
    """A table partitioned by month and then by its integer column ``bucket``."""

    levels = ("year", "month", "bucket")

    def _level_values(self) -> list[Column]:
        return [*super()._level_values(), col("bucket")]


class BucketTable(PartitionedTable):
    """A table partitioned by its integer column ``bucket``."""

    levels = ("bucket",)

    def _level_values(self) -> list[Column]:
        return [col("bucket")]


class DayTable(PartitionedTable):
    """A table partitioned by its date column ``day``, as ``year=YYYY/month=MM/day=YYYY-MM-DD``."""

    levels = ("year", "month", "day")

    def _level_values(self) -> list[Column]:
        return [year("day"), lpad(month("day"), 2, "0"), col("day")]


@dataclass(frozen=True)
class BucketedDayTable(DayTable):
    """A day table hash-partitioned by account into ``buckets`` that can be rewritten independently."""

    buckets: int = 1

    levels = (*DayTable.levels, "bucket")

    def _partition_columns(self) -> list[str]:
        return ["day", "account_id"]

    def _level_values(self) -> list[Column]:
        return [
            *super()._level_values(),
            pmod(xxhash64("account_id"), lit(self.buckets)),
        ]
