"""Sensor data aggregations and dropout detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    to_date,
    when,
)

from stridelake.analytics.inventory import with_sport
from stridelake.analytics.timeline import TIME_ORDER, Timeline
from stridelake.functions.numbers import (
    integer_divide,
    partial_mean,
    merged_mean,
    positive_or_null,
)
from stridelake.functions.times import epoch_micros, minute_start
from stridelake.operators.joins import asof_join
from stridelake.operators.ordered import lead_value, max_before
from stridelake.schemas import SAMPLE_KEY

_RUNNING_FORM_COLUMNS = (
    "stride_length_cm",
    "cadence_spm",
    "vertical_oscillation_cm",
    "ground_contact_time_ms",
)
_SENSORS = ("heart_rate", "speed", "power")


def samples_by_type(fit_records: DataFrame, activities: DataFrame) -> DataFrame:
    """Aggregate device samples by activity type and local month."""
    per_activity = fit_records.groupBy("activity_id").agg(
        count("*").alias("samples"),
        partial_mean(positive_or_null("heart_rate")).alias("heart_rate"),
        partial_mean("speed").alias("speed"),
        F.max("power").alias("power"),
    )
    return (
        with_sport(per_activity, activities, "year", "month")
        .groupBy("activity_type", "year", "month")
        .agg(
            F.sum("samples").alias("sample_count"),
            count("*").alias("activity_count"),
            merged_mean("heart_rate").alias("avg_heart_rate"),
            merged_mean("speed").alias("avg_speed"),
            F.max("power").alias("max_power"),
        )
    )


def running_form_by_speed(
    metrics: DataFrame, activities: DataFrame, band_mps: float = 0.5
) -> DataFrame:
    """Average the running form metrics per account and speed band."""
    speed_band = (floor(col("speed_mps") / band_mps) * band_mps).alias("band_mps")
    per_activity = (
        metrics.where((col("speed_mps") > 0) & col("stride_length_cm").isNotNull())
        .groupBy("activity_id", speed_band)
        .agg(
            count("*").alias("samples"),
            *(partial_mean(name).alias(name) for name in _RUNNING_FORM_COLUMNS),
        )
    )
    return (
        per_activity.join(activities.select("activity_id", "account_id"), "activity_id")
        .groupBy("account_id", "band_mps")
        .agg(
            F.sum("samples").alias("sample_count"),
            count("*").alias("activity_count"),
            *(merged_mean(name).alias(name) for name in _RUNNING_FORM_COLUMNS),
        )
    )


def sensor_quantiles(
    fit_records: DataFrame,
    activities: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95, 99),
) -> DataFrame:
    """Compute percentiles of positive heart rate, speed and power values per activity type.

    Devices store these values in at most 16 bits, so a histogram is mergeable and bounded in size
    like a quantile sketch, but exact. Values are collected into arrays, one row per activity and
    day, before the join that adds the activity type.
    """
    readings = array(
        *(collect_list(positive_or_null(name).cast("double")) for name in _SENSORS)
    )
    daily_readings = fit_records.groupBy("activity_id", to_date("timestamp")).agg(
        readings.alias("lists")
    )
    group_keys = ["activity_type", "sensor"]
    sensor_window = Window.partitionBy(*group_keys)
    histogram = (
        with_sport(daily_readings, activities)
        .select("activity_type", posexplode("lists").alias("sensor", "values"))
        .withColumn("value", explode("values"))
        .groupBy(*group_keys, "value")
        .count()
        .withColumn("up_to", F.sum("count").over(sensor_window.orderBy("value")))
        .withColumn("value_count", F.sum("count").over(sensor_window))
    )
    return (
        histogram.withColumn("pct", explode(lit(list(percentiles))))
        .where(col("up_to") * 100 >= col("value_count") * col("pct"))
        .groupBy(*group_keys, "pct", "value_count")
        .agg(F.min("value").alias("estimate"))
        .withColumn("sensor", get(lit(list(_SENSORS)), "sensor"))
    )


def sensor_dropouts(timeline: Timeline) -> DataFrame:
    """Find intervals where heart rate, power or position dropped out and later recovered."""
    presence_checks = {
        "heart_rate": col("heart_rate") != 0,
        "power": col("power").isNotNull(),
        "position": col("position_lat").isNotNull() & col("position_lon").isNotNull(),
    }
    reading_times = [
        when(condition, col("second")).alias(name)
        for name, condition in presence_checks.items()
    ]
    scanned = TIME_ORDER.scan(
        timeline.chunked().select(*SAMPLE_KEY, "second", "chunk", *reading_times),
        **{f"{name}_before": max_before(col(name)) for name in presence_checks},
        **{f"{name}_next": lead_value(name) for name in presence_checks},
    )

    def build_sensor_state(name: str) -> Column:
        return struct(
            lit(name).alias("sensor"),
            when(col(name).isNull(), col(f"{name}_before")).alias("lost_after"),
            col(f"{name}_next").alias("back_at"),
        )

    return (
        scanned.select(
            *SAMPLE_KEY, inline(array(*map(build_sensor_state, presence_checks)))
        )
        .where(col("lost_after").isNotNull())
        .groupBy("activity_id", "sensor", "lost_after")
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            count("*").alias("sample_count"),
            (F.max("back_at") - col("lost_after")).alias("gap_sec"),
        )
        .where(col("gap_sec").isNotNull())
        .drop("lost_after")
    )


def downsample_metrics(metrics: DataFrame) -> DataFrame:
    """Downsample chart metrics to one row per activity and clock minute."""

    def last_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), col("timestamp"))).alias(name)

    return (
        metrics.where(col("timestamp").isNotNull())
        .groupBy("activity_id", minute_start(col("timestamp")).alias("minute_start"))
        .agg(
            count("*").alias("sample_count"),
            avg(positive_or_null("heart_rate")).alias("avg_heart_rate"),
            F.max(positive_or_null("heart_rate")).alias("max_heart_rate"),
            avg("speed_mps").alias("avg_speed_mps"),
            avg("power_w").alias("avg_power_w"),
            last_non_null("distance_m"),
            last_non_null("elevation_m"),
        )
    )


def align_with_device(metrics: DataFrame, fit_records: DataFrame) -> DataFrame:
    """As-of join each chart sample to the latest device sample at or before it, adding the lag."""
    device_samples = fit_records.select(
        "activity_id",
        *(
            col(name).alias(f"fit_{name}")
            for name in ("timestamp", "heart_rate", "power")
        ),
    )
    chart_samples = metrics.select(*SAMPLE_KEY, "heart_rate")
    aligned = asof_join(
        chart_samples, device_samples, ["activity_id"], "timestamp", "fit_timestamp"
    )
    lag_micros = epoch_micros(col("timestamp")) - epoch_micros(col("fit_timestamp"))
    return aligned.withColumn("lag_ms", integer_divide(lag_micros, 1000))
