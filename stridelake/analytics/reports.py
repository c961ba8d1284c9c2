"""Reports on activity summaries, across all accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    extract,
    floor,
    format_string,
    get,
    grouping_id,
    lit,
    row_number,
    to_date,
    translate,
    weekday,
    weekofyear,
    when,
    zeroifnull,
)

from stridelake.functions.numbers import integer_divide, positive_or_null
from stridelake.operators.quantiles import exact_quantiles
from stridelake.scratch import materialize

_WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def pace_sec_per_km() -> Column:
    """An activity's pace; null unless its duration and distance are both above 0."""
    return positive_or_null("duration_sec") * 1000 / positive_or_null("distance_m")


def long_runs(
    activities: DataFrame, year: int, month: int, min_m: float = 10_000
) -> DataFrame:
    """One month's long runs with their pace. On a stored table only that month is read."""
    pace = pace_sec_per_km()
    band = (
        when(pace < 300, "fast")
        .when(pace < 360, "steady")
        .when(pace.isNotNull(), "easy")
        .otherwise("unknown")
    )
    return (
        activities.where((col("year") == year) & (col("month") == month))
        .where((col("activity_type") == "running") & (col("distance_m") >= min_m))
        .select(
            "activity_id",
            "start_time_local",
            "distance_m",
            pace.alias("pace_sec_per_km"),
            band.alias("pace_band"),
        )
    )


def distance_rollup(activities: DataFrame) -> DataFrame:
    """Totals by sport, year and month. ``rollup_level`` is the number of columns rolled up."""
    levels = ["activity_type", "year", "month"]
    sums = [F.sum(name).alias(name) for name in ("distance_m", "duration_sec")]
    per_account = activities.groupBy(*levels, "account_id").agg(
        count("*").alias("rows"), *sums
    )
    figures = [
        zeroifnull(F.sum("rows")).alias("activity_count"),
        count_distinct("account_id").alias("account_count"),
        *sums,
    ]
    subtotals = per_account.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        bit_count(grouping_id()).alias("rollup_level"), *figures
    )
    # Unlike a grouping set, a plain aggregate has a row even if the table has none.
    overall = per_account.agg(lit(len(levels)).alias("rollup_level"), *figures)
    totals = subtotals.unionByName(overall, allowMissingColumns=True)
    return totals.select("rollup_level", *totals.drop("rollup_level").columns)


def distance_quantiles(activities: DataFrame, min_activities: int = 5) -> DataFrame:
    """The exact quartiles, 95th percentile and mean of each sport's distances above 0."""
    fractions = {"p25_m": 0.25, "median_m": 0.5, "p75_m": 0.75, "p95_m": 0.95}
    moved = activities.where(col("distance_m") > 0)
    return (
        exact_quantiles(moved, ["activity_type"], "distance_m", fractions)
        .withColumnsRenamed({"value_count": "activity_count", "mean": "mean_m"})
        .where(col("activity_count") >= min_activities)
    )


def longest_activities(
    activities: DataFrame, limit: int = 10, offset: int = 0
) -> DataFrame:
    """One page of the ranking by distance; the lower id goes first among equals."""
    order = [desc("distance_m"), asc("activity_id")]
    leaders = activities.where(col("distance_m").isNotNull()).orderBy(*order)
    return (
        leaders.offset(offset)
        .limit(limit)
        .select(
            (row_number().over(Window.orderBy(*order)) + offset).alias("place"),
            "activity_id",
            "account_id",
            "activity_type",
            "start_time_local",
            "distance_m",
        )
    )


def longer_than_type_mean(activities: DataFrame, margin_m: float = 0.001) -> DataFrame:
    """Activities whose distance exceeds the mean of their sport by more than a rounding error."""
    means = activities.groupBy("activity_type").agg(
        avg("distance_m").alias("type_mean_m")
    )
    # Written out, the means have a known size, and if it is small no activity is shuffled.
    return (
        activities.join(materialize(means), "activity_type")
        .where(col("distance_m") - col("type_mean_m") > margin_m)
        .select("activity_id", "activity_type", "distance_m", "type_mean_m")
    )


def log_labels(activities: DataFrame) -> DataFrame:
    """The texts of a training log: ISO week, weekday, sport, duration, pace and offset from UTC."""
    day = to_date("start_time_local")
    seconds = when(col("duration_sec") >= 0, floor("duration_sec"))
    pace = floor(pace_sec_per_km())
    offset_sec = (col("start_time_local") - col("start_time_utc")).cast("long")

    def label(pattern: str, *parts: Column) -> Column:
        return when(parts[0].isNotNull(), format_string(pattern, *parts))

    week = label("%04d-W%02d", extract(lit("YEAROFWEEK"), day), weekofyear(day))
    clock = (
        integer_divide(seconds, 3600),
        integer_divide(seconds, 60) % 60,
        seconds % 60,
    )
    return activities.select(
        "activity_id",
        week.alias("week_label"),
        get(lit(_WEEKDAYS), weekday(day)).alias("weekday_name"),
        coalesce(translate("activity_type", "_", " "), lit("unknown")).alias("sport"),
        label("%d:%02d:%02d", *clock).alias("duration_text"),
        label("%d:%02d", integer_divide(pace, 60), pace % 60).alias("pace_text"),
        integer_divide(offset_sec, 60).alias("utc_offset_min"),
    )
