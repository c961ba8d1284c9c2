"""Splits, segments and best efforts within each recording."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    lag,
    lead,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from stridelake.analytics.timeline import TIME_ORDER, PAUSE_SEC, Timeline
from stridelake.functions.numbers import round_to_integer, positive_or_null
from stridelake.functions.times import from_epoch_seconds
from stridelake.operators.ordered import max_before, lag_value, with_margins

_CM_PER_M = 100


def recording_segments(timeline: Timeline, moving_mps: float = 0.5) -> DataFrame:
    """Split each recording into segments at pauses and compute the moving time per segment."""
    scanned = TIME_ORDER.scan(
        timeline.chunked(),
        second_before=lag_value("second"),
        speed_before=lag_value("speed"),
    )
    gap = col("second") - col("second_before")
    is_segment_start = gap.isNull() | (gap > PAUSE_SEC)
    was_moving = ~is_segment_start & (col("speed_before") >= moving_mps)
    segments = TIME_ORDER.collapse_runs(
        scanned,
        starts=is_segment_start,
        start_time=(F.min, col("timestamp")),
        end_time=(F.max, col("timestamp")),
        sample_count=(F.sum, lit(1)),
        moving_sec=(F.sum, when(was_moving, gap).otherwise(0)),
        pause_before_sec=(F.max, when(is_segment_start, gap)),
    )
    numbered = segments.withColumn("run_no", col("run_no").cast("int"))
    return numbered.withColumnRenamed("run_no", "segment_no")


def kilometre_splits(timeline: Timeline, split_m: int = 1000) -> DataFrame:
    """Compute time, distance, pace and heart rate per kilometre.

    Splits use the running maximum of distance, so progress never decreases.
    """
    distance = col("distance")
    scanned = TIME_ORDER.scan(
        timeline.having("distance").chunked(), reached=max_before(distance)
    )
    progress = greatest(distance, "reached")
    split_no = (floor(progress / split_m) + 1).cast("int").alias("split_no")
    splits = scanned.groupBy("activity_id", split_no).agg(
        F.max("timestamp").alias("end_time"),
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        F.min(progress).alias("first_progress"),
        F.max(progress).alias("last_progress"),
        avg(positive_or_null("heart_rate")).alias("avg_heart_rate"),
    )
    # Distance is a 32-bit field capped below 43,000 km, which bounds the window partition size.
    split_window = Window.partitionBy("activity_id").orderBy("split_no")

    def split_delta(name: str) -> Column:
        last = col(f"last_{name}")
        return last - coalesce(lag(last).over(split_window), col(f"first_{name}"))

    return splits.select(
        "activity_id",
        "split_no",
        "end_time",
        split_delta("second").alias("elapsed_sec"),
        split_delta("progress").alias("distance_m"),
        try_divide(split_delta("second") * 1000, split_delta("progress")).alias(
            "pace_sec_per_km"
        ),
        "avg_heart_rate",
    )


def best_efforts(
    timeline: Timeline,
    targets_m: Sequence[int] = (400, 1000, 5000, 10_000),
    chunk_m: int = 50_000,
) -> DataFrame:
    """Find the fastest interval covering at least each target distance, using the earliest on ties.

    A best effort can only end on a sample that increases the running maximum distance, and its
    optimal start is the last sample at least the target distance behind. This lookback is bounded
    by distance, so after one time-ordered scan the samples are rechunked by distance.
    """
    distance_cm = round_to_integer(col("distance") * _CM_PER_M)
    scanned = TIME_ORDER.scan(
        timeline.having("distance").chunked().withColumn("progress", distance_cm),
        reached=max_before(col("progress")),
        second_before=lag_value("second"),
    )
    new_maxima = scanned.where(
        col("reached").isNull() | (col("progress") > col("reached"))
    )
    distance_window = Window.partitionBy("activity_id", "chunk").orderBy("progress")
    distance_chunks = with_margins(
        new_maxima, "progress", chunk_m * _CM_PER_M, max(targets_m) * _CM_PER_M
    ).withColumn("held_until", lead("second_before").over(distance_window))

    def effort_start(target_m: int) -> Column:
        lookback_window = distance_window.rangeBetween(
            Window.unboundedPreceding, -target_m * _CM_PER_M
        )
        return coalesce(
            F.max("held_until").over(lookback_window),
            first("second_before").over(distance_window),
        )

    def effort_score(target_m: int) -> Column:
        start_sec = col(f"start_{target_m}")
        return _score_struct(col("second") - start_sec, start_sec)

    with_starts = distance_chunks.withColumns(
        {f"start_{target}": effort_start(target) for target in targets_m}
    )
    scores = {target: effort_score(target) for target in targets_m}
    return _lowest_scores(with_starts.where(~col("is_margin")), scores).select(
        "activity_id",
        col("length").alias("target_m"),
        col("score").alias("elapsed_sec"),
        from_epoch_seconds(col("start")).alias("start_time"),
        from_epoch_seconds(col("start") + col("score")).alias("end_time"),
    )


def power_curve(
    timeline: Timeline, windows_sec: Sequence[int] = (1, 5, 60, 300, 1200)
) -> DataFrame:
    """Compute the maximum mean power for each window size over contiguous one-second samples."""
    scores = {
        seconds: _score_struct(-col(f"work_{seconds}"), col("second") - seconds + 1)
        for seconds in windows_sec
    }
    return _lowest_scores(_with_rolling_work(timeline, windows_sec), scores).select(
        "activity_id",
        col("length").alias("window_sec"),
        (-col("score") / col("length")).alias("best_power_w"),
        from_epoch_seconds(col("start")).alias("start_time"),
    )


def weighted_power(timeline: Timeline, window_sec: int = 30) -> DataFrame:
    """Compute mean and weighted power per activity.

    Weighted power is the fourth-power mean of the rolling averages (30 seconds by default), which
    gives surges more weight.
    """
    rolling_mean = col(f"work_{window_sec}") / window_sec
    power_stats = (
        _with_rolling_work(timeline, [window_sec])
        .groupBy("activity_id")
        .agg(
            count("*").alias("sample_count"),
            avg("power").alias("avg_power_w"),
            count(rolling_mean).alias("window_count"),
            F.pow(avg(F.pow(rolling_mean, 4)), 0.25).alias("weighted_power_w"),
        )
    )
    return power_stats.withColumn(
        "variability", try_divide("weighted_power_w", "avg_power_w")
    )


def _with_rolling_work(timeline: Timeline, windows_sec: Sequence[int]) -> DataFrame:
    """Add ``work_{n}`` to power samples: the n-second rolling sum, null if the window has gaps."""
    time_window = TIME_ORDER.within_chunk()
    cumulative_power = F.sum("power").over(
        time_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    def rolling_work(seconds: int) -> Column:
        is_contiguous = (
            col("second") - lag("second", seconds - 1).over(time_window) == seconds - 1
        )
        return when(
            is_contiguous, col("running") - lag("running", seconds, 0).over(time_window)
        )

    return (
        timeline.having("power")
        .with_margins(max(windows_sec) - 1)
        .withColumn("running", cumulative_power)
        .withColumns(
            {f"work_{seconds}": rolling_work(seconds) for seconds in windows_sec}
        )
        .where(~col("is_margin"))
    )


def _score_struct(score: Column, start: Column) -> Column:
    return when(score.isNotNull(), struct(score.alias("score"), start.alias("start")))


def _lowest_scores(
    samples: DataFrame, scores_by_length: Mapping[int, Column]
) -> DataFrame:
    """Return the minimum ``score`` and its earliest ``start`` per activity and ``length``."""
    min_scores = map_from_arrays(
        lit(list(scores_by_length)), array(*map(F.min, scores_by_length.values()))
    )
    per_activity = samples.groupBy("activity_id").agg(min_scores.alias("bests"))
    unpivoted = per_activity.select(
        "activity_id", explode("bests").alias("length", "best")
    )
    return unpivoted.where(col("best").isNotNull()).select(
        "activity_id", "length", "best.*"
    )
