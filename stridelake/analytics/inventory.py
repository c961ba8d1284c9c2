"""Data profiling and reconciliation for the typed tables.

``activity_id`` is the only join key: the tables derive ``year`` and ``month`` from different time
bases, and one activity's samples may span multiple months.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    inline_outer,
    least,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from stridelake.functions.numbers import positive_or_null, total
from stridelake.functions.times import epoch_seconds, from_epoch_seconds
from stridelake.operators.shape import union_relaxed
from stridelake.schemas import METRICS

# Maps device columns to the equivalent chart columns, which use the same units.
_CHART_COLUMN_MAPPING = {
    "speed": "speed_mps",
    "power": "power_w",
    "distance": "distance_m",
    "altitude": "elevation_m",
}


def table_totals(
    tables: Mapping[str, DataFrame], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute row and activity counts, time range and maximum heart rate per table or group."""
    return union_relaxed(
        _aggregate_totals(table_name, df, group_cols)
        for table_name, df in tables.items()
    )


def month_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row and activity counts and the time range for each table's monthly partitions."""
    return table_totals(tables, ["year", "month"]).drop(
        "untimed_rows", "max_heart_rate"
    )


def checksums(table_name: str, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows and sum distance and heart rate per group, for comparing two builds."""
    distance_col = "distance" if table_name == "fit_records" else "distance_m"
    heart_rate_col = "avg_hr" if table_name == "activities" else "heart_rate"
    return df.groupBy(lit(table_name).alias("table_name"), *group_cols).agg(
        count("*").alias("row_count"),
        F.sum(distance_col).alias("distance_sum"),
        F.sum(heart_rate_col).cast("double").alias("heart_rate_sum"),
    )


def _aggregate_totals(
    table_name: str, df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    time_col = "timestamp"
    heart_rate_col = "heart_rate"
    if table_name == "activities":
        # This table is partitioned by local month, so grouped totals use local time.
        time_col = "start_time_local" if group_cols else "start_time_utc"
        heart_rate_col = "max_hr"
    per_activity = df.groupBy(*group_cols, "activity_id").agg(
        count("*").alias("rows"),
        count(time_col).alias("timed"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        F.max(heart_rate_col).cast("double").alias("heart_rate"),
    )
    stats = per_activity.groupBy(*group_cols).agg(
        total("rows").alias("row_count"),
        count("activity_id").alias("activity_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        total(col("rows") - col("timed")).alias("untimed_rows"),
        F.max("heart_rate").alias("max_heart_rate"),
    )
    return stats.select(lit(table_name).alias("table_name"), "*")


def sample_coverage(
    activities: DataFrame, fit_records: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Find activity IDs that appear in some, but not all, of the three tables."""
    activity_refs = union_relaxed(
        [
            activities.select("activity_id", "account_id", lit(1).alias("summary")),
            fit_records.select("activity_id", lit(1).alias("fit")),
            metrics.select("activity_id", lit(1).alias("metric")),
        ]
    )
    source_counts = activity_refs.groupBy("activity_id").agg(
        (count("summary") > 0).alias("has_summary"),
        F.max("account_id").alias("account_id"),
        count("fit").alias("fit_samples"),
        count("metric").alias("metric_samples"),
    )
    return source_counts.where(
        ~col("has_summary") | (least("fit_samples", "metric_samples") == 0)
    )


def sample_key_overlap(fit_records: DataFrame, metrics: DataFrame) -> DataFrame:
    """Count the intersection, differences and union of device and chart timestamps per activity.

    Device timestamps have second precision, so only whole-second chart timestamps can match. Both
    are packed into 64-second bitmaps before the shuffle, with a separate bitmap for nulls.
    """
    timestamp = col("timestamp")
    second = epoch_seconds(timestamp)
    word_index = shiftright(second, 6).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), zeroifnull(second % 64).cast("int")
    )

    def encode_timestamps(samples: DataFrame, source: str) -> DataFrame:
        whole_second_mask = when(timestamp != from_epoch_seconds(second), 0).otherwise(
            bit_mask
        )
        return samples.select(
            "activity_id", word_index, whole_second_mask.alias(source)
        )

    bitmap_counts = (
        union_relaxed(
            [encode_timestamps(fit_records, "fit"), encode_timestamps(metrics, "chart")]
        )
        .groupBy("activity_id", "word")
        .agg(
            count("fit").alias("fit"),
            count("chart").alias("chart"),
            bit_count(bit_or("fit").bitwiseAND(bit_or("chart"))).alias("shared"),
        )
    )
    fit_count, chart_count, shared_count = map(total, ("fit", "chart", "shared"))
    return bitmap_counts.groupBy("activity_id").agg(
        shared_count.alias("in_both"),
        (fit_count - shared_count).alias("only_fit"),
        (chart_count - shared_count).alias("only_metrics"),
        (fit_count + chart_count - shared_count).alias("in_either"),
    )


def union_samples(fit_records: DataFrame, metrics: DataFrame) -> DataFrame:
    """Union both sample tables using the chart column names and add a ``source`` column."""
    device_samples = fit_records.withColumnsRenamed(_CHART_COLUMN_MAPPING).withColumn(
        "source", lit("device")
    )
    common_cols = [name for name in device_samples.columns if name in metrics.columns]
    return union_relaxed(
        [device_samples, metrics.select(*common_cols, lit("chart").alias("source"))]
    )


def with_sport(
    per_activity: DataFrame, activities: DataFrame, *extra_cols: str
) -> DataFrame:
    """Left join ``activity_type`` onto per-activity aggregates, leaving it null if unknown."""
    sports = activities.select("activity_id", "activity_type", *extra_cols)
    return per_activity.join(sports, "activity_id", "left")


def metric_coverage(metrics: DataFrame, activities: DataFrame) -> DataFrame:
    """Compute value, null and activity counts and the value range per sport and metric."""

    def metric_stats(metric: str) -> Column:
        return struct(
            lit(metric).alias("metric"),
            count(metric).alias("present"),
            F.min(metric).alias("least"),
            F.max(metric).alias("greatest"),
        )

    per_activity = metrics.groupBy("activity_id").agg(
        count("*").alias("samples"), array(*map(metric_stats, METRICS)).alias("figures")
    )
    return (
        with_sport(per_activity, activities)
        .select("activity_type", "samples", inline_outer("figures"))
        .groupBy("activity_type", "metric")
        .agg(
            F.sum("present").alias("value_count"),
            F.sum(col("samples") - col("present")).alias("null_count"),
            count_if(col("present") > 0).alias("activity_count"),
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
        )
    )


def reconcile_summaries(
    activities: DataFrame,
    fit_records: DataFrame,
    distance_rel_tolerance: float = 0.05,
    heart_rate_tolerance_bpm: float = 10,
) -> DataFrame:
    """Reconcile each recorded activity's reported distance and heart rate against its samples."""
    sample_stats = fit_records.groupBy("activity_id").agg(
        F.max("distance").alias("sample_distance_m"),
        avg(positive_or_null("heart_rate")).alias("sample_avg_hr"),
    )
    distance_diff = F.abs(col("distance_m") - col("sample_distance_m"))
    heart_rate_diff = F.abs(col("avg_hr") - col("sample_avg_hr"))
    return activities.join(sample_stats, "activity_id").select(
        "activity_id",
        "distance_m",
        "sample_distance_m",
        (distance_diff > col("distance_m") * distance_rel_tolerance).alias(
            "distance_off"
        ),
        "avg_hr",
        "sample_avg_hr",
        (heart_rate_diff > heart_rate_tolerance_bpm).alias("heart_rate_off"),
    )
