"""Numeric column helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    signum,
    struct,
    try_divide,
    when,
)


def positive_or_null(col_name: str) -> Column:
    """Replace non-positive values with null. Sensors report 0 when they have no reading."""
    return when(col(col_name) > 0, col(col_name))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_to_integer(value: Column) -> Column:
    """Round to the nearest integer (ties away from zero) without costly decimal arithmetic."""
    return (value + signum(value) / 2).cast("long")


def partial_mean(value: Column | str) -> Column:
    """Return a (sum, count) partial aggregate for :func:`merged_mean` to roll up."""
    return struct(F.sum(value).alias("sum"), count(value).alias("count"))


def merged_mean(col_name: str) -> Column:
    """Merge :func:`partial_mean` aggregates into a mean, or null if there are no values."""
    return try_divide(F.sum(col(col_name)["sum"]), F.sum(col(col_name)["count"]))
