"""Daily, weekly and yearly training metrics per account.

Activities are first aggregated to at most one row per account and day. All window functions run on
those rows, so partition size is bounded by the date range regardless of activity count.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_date,
    try_divide,
    unix_date,
    weekday,
    when,
    year,
)

from stridelake.functions.numbers import total
from stridelake.functions.times import week_start

_DAYS_PER_CHUNK = 512


def weekly_volume(activities: DataFrame) -> DataFrame:
    """Aggregate volume per account and Monday-to-Sunday week, filling gaps with zeros."""
    weekly_totals = (
        _with_local_date(activities)
        .groupBy("account_id", week_start(col("day")).alias("week_start"))
        .agg(
            count("*").alias("activity_count"),
            bit_count(bit_or(F.pow(2, weekday("day")).cast("int"))).alias(
                "active_days"
            ),
            total("distance_m").alias("distance_m"),
            total("duration_sec").alias("duration_sec"),
        )
    )
    return _fill_gaps(weekly_totals, "week_start", step_days=7).withColumn(
        "previous_distance_m", lag("distance_m").over(_account_window("week_start"))
    )


def daily_load(activities: DataFrame) -> DataFrame:
    """Sum training minutes per account and local date, zero-filling gaps between active days."""
    daily_totals = (
        _with_local_date(activities)
        .where(col("duration_sec") > 0)
        .groupBy("account_id", "day")
        .agg(F.sum(col("duration_sec") / 60).alias("load_min"))
    )
    return _fill_gaps(daily_totals, "day", step_days=1)


def rolling_training_load(
    activities: DataFrame, acute_days: int = 7, chronic_days: int = 28
) -> DataFrame:
    """Compute the acute and chronic rolling means of daily load, and their ratio."""
    rolling_means = {
        name: F.sum("load_min").over(_account_window("day").rowsBetween(1 - days, 0))
        / days
        for name, days in (("acute_min", acute_days), ("chronic_min", chronic_days))
    }
    loads = daily_load(activities).withColumns(rolling_means)
    return loads.withColumn("load_ratio", try_divide("acute_min", "chronic_min"))


def fitness_and_fatigue(
    activities: DataFrame, fitness_days: int = 42, fatigue_days: int = 7
) -> DataFrame:
    """Compute slow and fast exponential moving averages of daily load over the full history."""
    fitness = _with_decayed_load(daily_load(activities), "fitness", fitness_days)
    return _with_decayed_load(fitness, "fatigue", fatigue_days)


def activity_streaks(activities: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive active days and flag each account's longest (earliest on ties)."""
    daily_counts = _with_local_date(activities).groupBy("account_id", "day").count()
    # Gaps and islands: date minus row number is constant within a streak, so it is the group key.
    streaks = (
        daily_counts.withColumn(
            "streak", unix_date("day") - row_number().over(_account_window("day"))
        )
        .groupBy("account_id", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.sum("count").alias("activity_count"),
        )
        .where(col("day_count") >= min_days)
    )
    rank_window = Window.partitionBy("account_id").orderBy(
        desc("day_count"), "first_day"
    )
    return streaks.drop("streak").withColumn(
        "is_longest", row_number().over(rank_window) == 1
    )


def year_in_review(activities: DataFrame, fit_records: DataFrame) -> DataFrame:
    """Compute totals, top sport, longest activity and max altitude per account and local year."""
    group_keys = ["account_id", "year"]
    dated_activities = _with_local_date(activities).withColumn("year", year("day"))
    max_altitudes = fit_records.groupBy("activity_id").agg(
        F.max("altitude").alias("altitude")
    )
    monthly_counts = [count_if(F.month("day") == month) for month in range(1, 13)]
    distance = col("distance_m")
    longest_activity = F.min(
        when(distance.isNotNull(), struct(-distance, "activity_id"))
    )
    totals = [
        total(name).alias(name)
        for name in ("distance_m", "duration_sec", "elevation_gain_m")
    ]
    yearly_stats = (
        dated_activities.join(max_altitudes, "activity_id", "left")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("activity_count"),
            size(collect_set("day")).alias("active_days"),
            *totals,
            array(*monthly_counts).alias("monthly_counts"),
            longest_activity["activity_id"].alias("longest_activity_id"),
            F.max("altitude").alias("highest_altitude_m"),
        )
    )
    type_counts = (
        dated_activities.where(col("activity_type").isNotNull())
        .groupBy(*group_keys, "activity_type")
        .count()
    )
    top_type = F.min(struct(-col("count"), "activity_type"))["activity_type"]
    summary = yearly_stats.join(
        type_counts.groupBy(*group_keys).agg(top_type.alias("top_type")),
        group_keys,
        "left",
    )
    return summary.select(
        *yearly_stats.columns[:-2], "top_type", *yearly_stats.columns[-2:]
    )


def _with_local_date(activities: DataFrame) -> DataFrame:
    with_start_time = activities.where(col("start_time_local").isNotNull())
    return with_start_time.withColumn("day", to_date("start_time_local"))


def _account_window(date_col: str) -> WindowSpec:
    return Window.partitionBy("account_id").orderBy(date_col)


def _fill_gaps(df: DataFrame, date_col: str, step_days: int) -> DataFrame:
    """Insert a zero-filled row for each missing period between an account's existing rows."""
    metric_cols = df.drop("account_id", date_col).columns
    gap_days = coalesce(
        datediff(lead(date_col).over(_account_window(date_col)), date_col), lit(1)
    )
    offsets = sequence(lit(0), col("gap") - 1, lit(step_days))
    exploded = df.withColumn("gap", gap_days).withColumn("offset", explode(offsets))
    return exploded.select(
        "account_id",
        date_add(date_col, "offset").alias(date_col),
        *(
            when(col("offset") == 0, col(name)).otherwise(0).alias(name)
            for name in metric_cols
        ),
    )


def _with_decayed_load(loads: DataFrame, output_col: str, days: int) -> DataFrame:
    """Add an exponential moving average of daily load without iterating over the days.

    The recurrence is ``today = yesterday * (1 - 1 / days) + load / days``. Dividing each load by
    the decay since a reference date turns it into a cumulative sum. To prevent overflow, the
    reference date resets with each chunk of days, and the final value of every earlier chunk is
    decayed to the current date and added.
    """
    decay = lit(1 - 1 / days)
    epoch_day = unix_date("day")
    offset = pmod(epoch_day, lit(_DAYS_PER_CHUNK))
    chunk_window = Window.partitionBy("account_id", epoch_day - offset).orderBy("day")
    cumulative_sum = F.sum(col("load_min") / days / F.pow(decay, offset)).over(
        chunk_window
    )
    chunk_end = when(offset == _DAYS_PER_CHUNK - 1, struct("day", output_col))
    preceding_window = _account_window("day").rowsBetween(Window.unboundedPreceding, -1)
    moving_average = aggregate(
        "endings",
        col(output_col),
        lambda acc, end: acc
        + end[output_col] * F.pow(decay, datediff("day", end["day"])),
    )
    return (
        loads.withColumn(output_col, cumulative_sum * F.pow(decay, offset))
        .withColumn("endings", collect_list(chunk_end).over(preceding_window))
        .withColumn(output_col, moving_average)
        .drop("endings")
    )
