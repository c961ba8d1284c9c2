"""Exact quantiles computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from stridelake.operators.ordered import ChunkedWindow, sum_after, sum_before


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute each key's ``value_count``, ``mean`` and named quantiles, ignoring nulls.

    A quantile lies at ``fraction * (count - 1)`` in the sorted values, linearly interpolated if
    needed. Spark's ``percentile`` holds all distinct values of a group in one buffer; here they
    are counted, then ranked chunk by chunk.
    """
    value = col(value_col)
    frequency = col("count")
    value_counts = df.where(value.isNotNull()).groupBy(*keys, value_col).count()
    by_value = ChunkedWindow(keys, [value_col])
    ranked = by_value.scan(
        by_value.in_even_chunks(value_counts),
        below=sum_before(frequency),
        above=sum_after(frequency),
    )
    last_rank = col("below") + frequency + col("above") - 1

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(when(col("below") <= rank, value))

    def compute_quantile(fraction: float) -> Column:
        rank = last_rank * fraction
        low = get_value_at_rank(floor(rank))
        high = get_value_at_rank(ceil(rank))
        return low + (high - low) * F.max(rank - floor(rank))

    return ranked.groupBy(*keys).agg(
        F.sum(frequency).alias("value_count"),
        *(
            compute_quantile(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
    )
