"""Heart rate metrics per recording. A heart rate of 0 indicates a missing sensor reading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    timestamp_add,
    when,
)

from stridelake.analytics.timeline import TIME_ORDER, PAUSE_SEC, Timeline, trailing_sum
from stridelake.operators.ordered import lag_value
from stridelake.schemas import SAMPLE_KEY


def time_in_zones(timeline: Timeline, zones: DataFrame) -> DataFrame:
    """Compute the sample count and duration per activity and heart rate zone.

    Zones may overlap, and unmatched samples get a null zone. A sample's duration is the time to
    the next sample, or 0 if a pause follows. The zone table is small and manually maintained, so
    its boundaries are collected to bucket heart rates, turning the range join into an equi-join.
    """
    bounds_df = zones.select(explode(array("low_bpm", "high_bpm"))).dropna().distinct()
    bounds = lit([bound for (bound,) in bounds_df.collect()]).cast("array<int>")
    gap = lead("second").over(TIME_ORDER.within_chunk()) - col("second")
    bpm_histogram = (
        timeline.with_margins(-PAUSE_SEC)
        .withColumn("lasts", when(gap <= PAUSE_SEC, gap).otherwise(0))
        .where(~col("is_margin") & (col("heart_rate") > 0))
        .groupBy("activity_id", "heart_rate")
        .agg(count("*").alias("samples"), F.sum("lasts").alias("seconds"))
    )
    band, high_bpm = col("band"), col("high_bpm")
    zone_bands = zones.withColumn("band", explode(bounds)).where(
        (band >= col("low_bpm")) & (high_bpm.isNull() | (band < high_bpm))
    )
    return (
        bpm_histogram.withColumn(
            "band", array_max(F.filter(bounds, lambda b: b <= col("heart_rate")))
        )
        .join(zone_bands, "band", "left")
        .groupBy("activity_id", "zone_id", "zone_name")
        .agg(
            F.sum("samples").alias("sample_count"),
            F.sum("seconds").alias("seconds_in_zone"),
        )
    )


def rolling_heart_rate(timeline: Timeline, window_sec: int = 60) -> DataFrame:
    """Compute each reading's trailing moving average and its change from the previous reading."""
    bpm = col("heart_rate")
    readings = timeline.where(bpm > 0).with_margins(window_sec - 1)
    return (
        TIME_ORDER.scan(readings, bpm_before=lag_value("heart_rate"))
        .withColumn("window_samples", trailing_sum(lit(1), window_sec))
        .withColumn("beats", trailing_sum(bpm, window_sec))
        .where(~col("is_margin"))
        .select(
            *SAMPLE_KEY,
            bpm,
            "window_samples",
            (col("beats") / col("window_samples")).alias("rolling_heart_rate"),
            (bpm - col("bpm_before")).alias("change_bpm"),
        )
    )


def resample_heart_rate(timeline: Timeline, max_gap_sec: int = PAUSE_SEC) -> DataFrame:
    """Resample heart rate to one-second intervals, linearly interpolating short gaps."""
    bpm, step = col("heart_rate"), col("step")
    time_window = TIME_ORDER.within_chunk()
    readings = timeline.where(bpm > 0).with_margins(-max_gap_sec)
    intervals = readings.withColumns(
        {
            "gap": lead("second").over(time_window) - col("second"),
            "rise": lead(bpm).over(time_window) - bpm,
        }
    )
    last_step = when(col("gap") <= max_gap_sec, col("gap") - 1).otherwise(0)
    interpolated_bpm = bpm + when(step > 0, col("rise") * step / col("gap")).otherwise(
        0.0
    )
    return (
        intervals.where(~col("is_margin"))
        .withColumn("step", explode(sequence(lit(0), last_step)))
        .select(
            "activity_id",
            timestamp_add("SECOND", step, "timestamp").alias("timestamp"),
            interpolated_bpm.alias("heart_rate"),
            (step > 0).alias("is_filled"),
        )
    )


def aerobic_decoupling(timeline: Timeline, min_span_sec: int = 600) -> DataFrame:
    """Compare the ratio of speed to heart rate between the two halves of each recording.

    Recordings whose valid samples span less than ``min_span_sec`` are excluded.
    """
    second = col("second")
    moving_samples = timeline.where(
        (col("speed") > 0) & (col("heart_rate") > 0)
    ).chunked()
    with_time_range = TIME_ORDER.with_totals(
        moving_samples, first=(F.min, second), last=(F.max, second)
    )
    is_first_half = second * 2 < col("first") + col("last")

    def efficiency(condition: Column) -> Column:
        return avg(when(condition, col("speed"))) / avg(
            when(condition, col("heart_rate"))
        )

    return (
        with_time_range.withColumn("span_sec", col("last") - col("first"))
        .where(col("span_sec") >= min_span_sec)
        .groupBy("activity_id", "span_sec")
        .agg(
            efficiency(is_first_half).alias("first_efficiency"),
            efficiency(~is_first_half).alias("second_efficiency"),
        )
        .withColumn(
            "efficiency_ratio", col("second_efficiency") / col("first_efficiency")
        )
    )
