"""Analytics over each account's chronological activity history.

An account may represent an entire club, so its history can be large and is scanned in chunks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    least,
    lit,
    regr_slope,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from stridelake.functions.times import MICROS_PER_SECOND, epoch_micros
from stridelake.operators.ordered import ChunkedWindow, lead_value, max_before
from stridelake.scratch import materialize

_START_ORDER = ["start_time_utc", "activity_id"]

# Exceeds the full timestamp range, but does not overflow when added to a timestamp in microseconds.
_UNBOUNDED_SEC = 10**12


def personal_records(activities: DataFrame) -> DataFrame:
    """Return the distance records per account and sport, each with the activity that broke it."""
    columns = [
        "activity_id",
        "account_id",
        "activity_type",
        "start_time_utc",
        "distance_m",
    ]
    distance = col("distance_m")
    candidates = _filter_with_start_time(activities).where(
        col("activity_type").isNotNull() & (distance > 0)
    )
    sport_window = ChunkedWindow(["account_id", "activity_type"], _START_ORDER)
    chunked = sport_window.in_even_chunks(candidates.select(*columns))
    with_previous_best = sport_window.scan(
        chunked, previous_best_m=max_before(distance)
    )
    records = materialize(
        with_previous_best.where(distance > coalesce("previous_best_m", lit(0)))
    )
    return sport_window.scan(records, beaten_by=lead_value("activity_id")).drop("chunk")


def overlapping_activities(activities: DataFrame) -> DataFrame:
    """Group each account's activities by time overlap and mark the longest per group as primary."""
    start = col("start")
    duration = col("duration_sec")
    valid_activities = (
        _filter_with_start_time(activities)
        .where(duration > 0)
        .select("account_id", *_START_ORDER, duration)
    )
    intervals = valid_activities.withColumn(
        "start", epoch_micros(col("start_time_utc"))
    )
    end = start + ceil(least(duration, lit(_UNBOUNDED_SEC))) * MICROS_PER_SECOND

    account_window = ChunkedWindow(["account_id"], _START_ORDER)
    with_max_end = materialize(
        account_window.scan(
            account_window.in_even_chunks(intervals), busy_until=max_before(end)
        )
    )
    group_start = when(col("busy_until").isNull() | (start >= col("busy_until")), start)
    grouped = materialize(
        account_window.scan(with_max_end, opened=max_before(group_start)).select(
            "activity_id",
            "account_id",
            duration,
            coalesce(group_start, "opened").alias("opened"),
        )
    )
    group_stats = grouped.groupBy("account_id", "opened").agg(
        F.min("activity_id").alias("group_id"),
        count("*").alias("group_size"),
        F.min(struct(-duration, "activity_id"))["activity_id"].alias("primary_id"),
    )
    return grouped.join(
        group_stats.where(col("group_size") > 1), ["account_id", "opened"]
    ).select(
        "activity_id",
        "account_id",
        "group_id",
        "group_size",
        (col("activity_id") == col("primary_id")).alias("is_primary"),
    )


def speed_trend(activities: DataFrame, min_days: int = 5) -> DataFrame:
    """Fit a least-squares speed trend per account and sport, evaluated on its first and last day."""
    is_valid = (col("distance_m") > 0) & (col("duration_sec") > 0)
    points = activities.where(is_valid).select(
        "account_id",
        "activity_type",
        unix_date(to_date("start_time_utc")).alias("day_no"),
        try_divide("distance_m", "duration_sec").alias("speed"),
    )
    slope = regr_slope("speed", "day_no")
    fitted_endpoints = [
        (avg("speed") + slope * (agg_func("day_no") - avg("day_no"))).alias(name)
        for name, agg_func in (("start_speed", F.min), ("end_speed", F.max))
    ]
    return (
        points.dropna()
        .groupBy("account_id", "activity_type")
        .agg(
            count("*").alias("activity_count"),
            avg("speed").alias("mean_speed"),
            *fitted_endpoints,
            count_distinct("day_no").alias("days"),
        )
        .where(col("days") >= min_days)
        .drop("days")
    )


def _filter_with_start_time(activities: DataFrame) -> DataFrame:
    return activities.where(col("start_time_utc").isNotNull())
