"""Split recordings into warm-up, work, recovery and cool-down."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, try_divide, when, zeroifnull

from stridelake.analytics.timeline import TIME_ORDER, PAUSE_SEC, Timeline
from stridelake.operators.ordered import Aggregate, ChunkedWindow, lag_value, sum_before
from stridelake.scratch import materialize

# Weights that convert each signal's relative change into effort. For the same change in effort,
# heart rate changes about half as much as speed, and power about twice as much.
_SENSITIVITY = {"speed": 1.0, "power": 0.5, "heart_rate": 2.0}
_PLAUSIBLE_BPM = (30, 220)

_SESSION_ORDER = ChunkedWindow(["activity_id", "session_no"], ["second"])


def workout_phases(
    timeline: Timeline,
    bucket_sec: int = 30,
    min_effort_drop: float = 0.15,
    min_easy_sec: int = 45,
    session_gap_sec: int = 600,
) -> DataFrame:
    """Segment each recording into ordered phases with their time ranges and signal averages.

    Every sample belongs to exactly one phase. A gap longer than ``session_gap_sec`` starts a new
    session, and phases never span sessions. Effort is computed per time bucket from the relative
    deviation of speed, power and heart rate from their session means.

    A below-average segment is classified as easy if it lasts at least ``min_easy_sec``, excluding
    pauses, and its lowest effort is at least ``min_effort_drop`` below the mean. An easy segment
    is a warm-up if it is first in its session, a cool-down if it is last, and a recovery otherwise.
    Segments without readings, and sessions in which no sensor reads above 0, are ``no_signal``.
    Everything else is work, so a steady activity has a single phase.
    """
    effort, kind = col("effort"), col("kind")

    def classify_effort(is_easy: Column) -> Column:
        return (
            when(effort.isNull(), "no_signal").when(is_easy, "easy").otherwise("work")
        )

    buckets = _with_effort(_aggregate_steps(timeline, bucket_sec, session_gap_sec))
    segments = _merge_adjacent_segments(
        buckets.withColumn("kind", classify_effort(effort < 0))
    )
    is_rest = (effort <= -min_effort_drop) & (col("active_sec") >= min_easy_sec)
    phases = _merge_adjacent_segments(
        segments.withColumn("kind", classify_effort(is_rest))
    )
    phase_name = (
        when(kind != "easy", kind)
        .when(col("start_time") == col("first_signal"), "warm_up")
        .when(col("end_time") == col("last_signal"), "cool_down")
        .otherwise("recovery")
    )
    return phases.select(
        "activity_id",
        col("run_no").cast("int").alias("phase_no"),
        phase_name.alias("phase"),
        "start_time",
        "end_time",
        "sample_count",
        "active_sec",
        col("session_no").cast("int"),
        *(_mean(signal).alias(f"avg_{signal}") for signal in _SENSITIVITY),
    )


def _mean(signal: str) -> Column:
    return try_divide(f"{signal}_sum", f"{signal}_count")


def _sum_aggregates(prefix: str = "") -> dict[str, tuple[Aggregate, Column]]:
    columns = [
        f"{signal}_{stat}" for signal in _SENSITIVITY for stat in ("sum", "count")
    ]
    return {prefix + name: (F.sum, col(name)) for name in columns}


def _aggregate_steps(
    timeline: Timeline, bucket_sec: int, session_gap_sec: int
) -> DataFrame:
    """Return one row per time bucket with signal sums, ``active_sec`` and 1-based ``session_no``."""
    bpm = col("heart_rate")
    buckets = materialize(
        timeline.chunked()
        .withColumn("heart_rate", when(bpm.between(*_PLAUSIBLE_BPM), bpm))
        .groupBy("activity_id", floor(col("second") / bucket_sec).alias("step"))
        .agg(
            F.min("chunk").alias("chunk"),
            F.min("second").alias("second"),
            F.max("second").alias("last_second"),
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            count("*").alias("sample_count"),
            *(F.sum(signal).alias(f"{signal}_sum") for signal in _SENSITIVITY),
            *(count(signal).alias(f"{signal}_count") for signal in _SENSITIVITY),
        )
    )
    gap = col("second") - col("before")
    active_gap_sec = when(gap <= PAUSE_SEC, gap).otherwise(0)
    buckets = TIME_ORDER.scan(buckets, before=lag_value("last_second")).withColumns(
        {
            "opens": when(gap <= session_gap_sec, 0).otherwise(1),
            "active_sec": col("last_second") - col("second") + active_gap_sec,
        }
    )
    sessionized = TIME_ORDER.scan(
        materialize(buckets), session_no=sum_before(col("opens"))
    )
    return sessionized.withColumn("session_no", col("session_no") + col("opens"))


def _with_effort(buckets: DataFrame) -> DataFrame:
    """Add ``effort`` to each time bucket: 0 at the session mean, null if there is no signal."""
    has_signal = sum(col(f"{signal}_count") for signal in _SENSITIVITY) > 0
    with_session_totals = _SESSION_ORDER.with_totals(
        buckets,
        first_signal=(F.min, when(has_signal, col("start_time"))),
        last_signal=(F.max, when(has_signal, col("end_time"))),
        **_sum_aggregates("whole_"),
    )
    deviations = [
        (try_divide(_mean(signal), _mean(f"whole_{signal}")) - 1) * sensitivity
        for signal, sensitivity in _SENSITIVITY.items()
    ]
    signal_count = sum(deviation.isNotNull().cast("int") for deviation in deviations)
    effort = try_divide(sum(map(zeroifnull, deviations)), signal_count)
    return with_session_totals.withColumn("effort", F.round(effort, 6)).drop(
        *_sum_aggregates("whole_")
    )


def _merge_adjacent_segments(segments: DataFrame) -> DataFrame:
    """Merge adjacent segments with the same session and ``kind``, keeping the minimum ``effort``."""
    min_cols = (
        "chunk",
        "second",
        "start_time",
        "effort",
        "kind",
        "session_no",
        "first_signal",
    )
    materialized = materialize(segments)
    scanned = TIME_ORDER.scan(
        materialized, kind_before=lag_value("kind"), in_session=lag_value("session_no")
    )
    return TIME_ORDER.collapse_runs(
        scanned,
        starts=expr("NOT (kind <=> kind_before AND session_no <=> in_session)"),
        **{name: (F.min, col(name)) for name in min_cols},
        **{name: (F.max, col(name)) for name in ("end_time", "last_signal")},
        **{name: (F.sum, col(name)) for name in ("sample_count", "active_sec")},
        **_sum_aggregates(),
    )
