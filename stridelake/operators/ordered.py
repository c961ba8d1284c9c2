"""Skew-resistant window calculations that spread each key across multiple tasks.

A plain window partitioned by activity sends a tracker that ran for months to a single task. Here
each key's rows are split into ordered *chunks*, and windows run per chunk. Dependencies across
chunks are handled in one of two ways, both exact:

* :meth:`ChunkedWindow.scan` propagates one summary row per chunk, for unbounded frames;
* :func:`with_margins` replicates the rows near a chunk boundary, for bounded frames.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from stridelake.scratch import materialize

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function that can be evaluated chunk by chunk.

    ``reduce(value, position)`` aggregates a chunk into one summary row, so the same window
    expression, ``look(value, window)``, works both across a key's chunks and within one chunk.
    """

    value: Column
    reduce: Callable[[Column, Column], Column]
    look: Callable[[Column, WindowSpec], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_non_null(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(_preceding_rows(window))


def _build_aggregates(aggs: dict[str, tuple[Aggregate, Column]]) -> list[Column]:
    return [agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()]


def lag_value(name: str) -> ChunkedWindowFunction:
    """Return the previous row's value, or null for a key's first row."""
    return ChunkedWindowFunction(
        col(name), max_by, lambda value, window: lag(value).over(window)
    )


def lead_value(name: str) -> ChunkedWindowFunction:
    """Return the next row's value, or null for a key's last row."""
    return ChunkedWindowFunction(
        col(name), min_by, lambda value, window: lead(value).over(window)
    )


def max_before(column: Column) -> ChunkedWindowFunction:
    """Return the maximum over all preceding rows, or null if they have no value."""
    return ChunkedWindowFunction(
        column,
        lambda value, _: F.max(value),
        lambda value, window: F.max(value).over(_preceding_rows(window)),
    )


def sum_before(column: Column) -> ChunkedWindowFunction:
    """Return the sum over all preceding rows, or 0 for a key's first row."""
    return ChunkedWindowFunction(
        column,
        lambda value, _: F.sum(value),
        lambda value, window: coalesce(
            F.sum(value).over(_preceding_rows(window)), lit(0)
        ),
    )


def sum_after(column: Column) -> ChunkedWindowFunction:
    """Return the sum of an integer column over all following rows, or 0 for a key's last row."""

    def sum_following(value: Column, window: WindowSpec) -> Column:
        # A frame that starts after the current row would be recomputed for every row.
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(value).over(full_frame) - F.sum(value).over(running_frame)

    return ChunkedWindowFunction(
        coalesce(column, lit(0)), lambda value, _: F.sum(value), sum_following
    )


def latest_before(
    condition: Column, columns: Sequence[str], by: str
) -> ChunkedWindowFunction:
    """Return a struct of ``columns`` from the latest preceding row matching ``condition``, or null.

    ``by`` is a single column that orders the matching rows.
    """

    def summarize_chunk(value: Column, _: Column) -> Column:
        # Aggregate each field separately: aggregating a struct would make Spark sort its input.
        order_key = when(value.isNotNull(), col(by))
        fields = [max_by(value[name], order_key).alias(name) for name in columns]
        return when(count(order_key) > 0, struct(*fields))

    return ChunkedWindowFunction(
        when(condition, struct(*columns)), summarize_chunk, _last_non_null
    )


@dataclass(frozen=True)
class ChunkedWindow:
    """A window partitioned by ``keys``, sorted by ``order`` and split by the ``chunk`` column.

    ``order`` must be unique within a key, and ``chunk`` must be non-decreasing in that order.
    A task holds one chunk's rows, or one summary row for each chunk of a key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: str = "chunk"

    def in_even_chunks(self, rows: DataFrame) -> DataFrame:
        """Assign evenly sized chunks, for when a fixed-width range could hold any number of rows.

        Chunks are Spark range partitions, which stay balanced on skewed data. Their boundaries
        come from a random sample, so the result is materialized to keep them stable.
        """
        partitioned = rows.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn(self.chunk, spark_partition_id()))

    def within_chunk(self) -> WindowSpec:
        """Return the window over a single chunk. It needs no extra shuffle after a scan."""
        return Window.partitionBy(*self.keys, self.chunk).orderBy(*self.order)

    def earlier_chunks(self) -> WindowSpec:
        """Return the window over a key's preceding chunks, for use on chunk summary rows."""
        by_chunk = Window.partitionBy(*self.keys).orderBy(self.chunk)
        return by_chunk.rangeBetween(Window.unboundedPreceding, -1)

    def scan(self, rows: DataFrame, **window_fns: ChunkedWindowFunction) -> DataFrame:
        """Add a column per window function, exactly as a window over the whole key would.

        Each chunk gets two boundary rows that summarize all preceding and following chunks, so a
        plain window over the chunk is sufficient. The input is read twice, once for the map-side
        aggregation that produces the boundary rows, and shuffled once.
        """

        def build_window_columns(window: WindowSpec) -> dict[str, Column]:
            return {name: fn.look(col(name), window) for name, fn in window_fns.items()}

        position = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        inputs = rows.withColumns({name: fn.value for name, fn in window_fns.items()})
        boundary_rows = (
            inputs.groupBy(*self.keys, self.chunk)
            .agg(
                *(
                    fn.reduce(col(name), position).alias(name)
                    for name, fn in window_fns.items()
                )
            )
            .withColumns(
                build_window_columns(Window.partitionBy(*self.keys).orderBy(self.chunk))
            )
            .withColumn("_side", explode(lit([-1, 1])))
        )
        padded_window = Window.partitionBy(*self.keys, self.chunk).orderBy(
            "_side", *self.order
        )
        return (
            inputs.withColumn("_side", lit(0))
            .unionByName(boundary_rows, allowMissingColumns=True)
            .withColumns(build_window_columns(padded_window))
            .where(col("_side") == 0)
            .drop("_side")
        )

    def with_totals(
        self, rows: DataFrame, **aggs: tuple[Aggregate, Column]
    ) -> DataFrame:
        """Add per-key aggregates to every row, joining on key and chunk. Keys must not be null.

        Each entry of ``aggs`` is ``(aggregate, value)``. The aggregate must be able to merge its
        own partial results, as ``min``, ``max`` and ``sum`` do.
        """
        key_window = Window.partitionBy(*self.keys)
        totals = {
            name: agg_fn(col(name)).over(key_window)
            for name, (agg_fn, _) in aggs.items()
        }
        per_chunk = rows.groupBy(*self.keys, self.chunk).agg(*_build_aggregates(aggs))
        return rows.join(per_chunk.withColumns(totals), [*self.keys, self.chunk])

    def collapse_runs(
        self, rows: DataFrame, starts: Column, **aggs: tuple[Aggregate, Column]
    ) -> DataFrame:
        """Aggregate each run of consecutive rows into its key, a 1-based ``run_no`` and ``aggs``.

        A run begins wherever ``starts`` is true, which must include each key's first row, and may
        span chunks. Aggregates are specified as in :meth:`with_totals`.
        """
        running_frame = self.within_chunk().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_runs = materialize(
            rows.withColumn("_piece", count_if(starts).over(running_frame))
            .groupBy(*self.keys, col(self.chunk).alias("_chunk"), "_piece")
            .agg(*_build_aggregates(aggs))
        )
        is_run_start = (col("_piece") > 0).cast("long")
        return (
            ChunkedWindow(self.keys, ["_piece"], "_chunk")
            .scan(partial_runs, _runs_before=sum_before(is_run_start))
            .groupBy(*self.keys, (col("_runs_before") + is_run_start).alias("run_no"))
            .agg(*(agg_fn(col(name)).alias(name) for name, (agg_fn, _) in aggs.items()))
        )


def with_margins(
    rows: DataFrame, position_col: str, chunk_width: int, overlap: int
) -> DataFrame:
    """Add ``chunk`` and replicate each row into the other chunks within ``overlap`` of it.

    A positive overlap lets windows look back that far and a negative one lets them look ahead.
    Replicated rows have ``is_margin`` set; drop them once the windows are computed.
    """
    own_chunk = floor(col(position_col) / chunk_width)
    farthest_chunk = floor((col(position_col) + overlap) / chunk_width)
    replicated = rows.withColumn("chunk", explode(sequence(own_chunk, farthest_chunk)))
    return replicated.withColumn("is_margin", col("chunk") != own_chunk)
