"""Detect anomalous activities, such as watches left running, car rides and sensor faults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from stridelake.analytics.timeline import Timeline
from stridelake.analytics.tracks import position_spikes
from stridelake.functions.numbers import positive_or_null
from stridelake.scratch import materialize

# Minimum standard deviation per feature, so small changes in low-variance groups are not flagged.
_MIN_SPREADS = {"duration": 0.25, "speed": 0.10, "heart_rate": 0.05}

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_MAX_BPM = 220

# Fraction of a recording's samples that scores as one standard deviation, per sensor fault type.
_FAULT_RATE_SCALES = {
    "heart_rate_spikes": 0.01,
    "heart_rate_dropouts": 0.05,
    "position_spikes": 0.005,
}


def flag_unusual_activities(
    activities_df: DataFrame,
    samples_df: DataFrame,
    threshold: float = 4.0,
    prior_weight: float = 3.0,
) -> DataFrame:
    """Return each activity's highest anomaly score, with a ``reason`` if it reaches ``threshold``.

    Duration, speed and heart rate get robust z-scores on a log scale, using the median and IQR.
    The quartiles per account and sport are shrunk toward the sport's, which are shrunk toward the
    global ones. At each level the prior counts as ``prior_weight`` activities. Recordings are also
    scored on their rates of impossible heart rates, dropouts (null or 0, only if a strap was worn)
    and position spikes. Scores are expressed in standard deviations.
    """
    features_df = activities_df.select(
        "activity_id",
        "account_id",
        "activity_type",
        struct("activity_type").alias("sport"),
        log1p(F.abs("duration_sec")).alias("duration"),
        log(positive_or_null("distance_m") / positive_or_null("duration_sec")).alias(
            "speed"
        ),
        log(positive_or_null("avg_hr")).alias("heart_rate"),
    )
    account_keys = ["account_id", "sport"]
    global_stats = _baseline_stats(features_df, [], "all").first()
    scored_df = (
        features_df.join(
            materialize(_baseline_stats(features_df, ["sport"], "sport")), "sport"
        )
        .join(
            materialize(_baseline_stats(features_df, account_keys, "own")), account_keys
        )
        .withColumns(
            {
                n: _robust_z_score(n, global_stats[f"all_{n}"], prior_weight)
                for n in _MIN_SPREADS
            }
        )
        .join(_sensor_fault_rates(samples_df), "activity_id", "left")
    )
    scored_reasons = [
        struct(zeroifnull(score).alias("score"), lit(reason).alias("reason"))
        for reason, score in _anomaly_scores().items()
    ]
    score = col("worst.score")
    return scored_df.withColumn("worst", greatest(*scored_reasons)).select(
        "activity_id",
        "account_id",
        "activity_type",
        score,
        (score >= threshold).alias("is_unusual"),
        when(score >= threshold, col("worst.reason")).alias("reason"),
    )


def _anomaly_scores() -> dict[str, Column]:
    """Map each anomaly reason to a score derived from the feature z-scores or fault rates."""
    duration, speed, heart_rate = map(col, _MIN_SPREADS)
    is_long = duration >= 2
    return {
        "left_running": when(is_long, greatest(duration, -speed)).otherwise(duration),
        # Down-weighted because sessions end early far more often than they run long.
        "too_short": -duration / 2,
        "too_fast": speed,
        "too_slow": when(~is_long, -speed),
        "odd_heart_rate": F.abs(heart_rate),
        **{fault: col(fault) / scale for fault, scale in _FAULT_RATE_SCALES.items()},
    }


def _baseline_stats(features_df: DataFrame, keys: list[str], level: str) -> DataFrame:
    return features_df.groupBy(*keys).agg(
        *(
            percentile_approx(n, [0.25, 0.5, 0.75]).alias(f"{level}_{n}")
            for n in _MIN_SPREADS
        ),
        *(F.count(name).alias(f"{level}_{name}_count") for name in _MIN_SPREADS),
    )


def _robust_z_score(
    col_name: str, global_quartiles: list[float] | None, prior_weight: float
) -> Column:
    quartiles = [lit(value) for value in global_quartiles or (0.0, 0.0, 0.0)]
    for level in ("sport", "own"):
        count, group_quartiles = col(f"{level}_{col_name}_count"), col(
            f"{level}_{col_name}"
        )
        quartiles = [
            (count * group_quartiles[i] + prior_weight * prior) / (count + prior_weight)
            for i, prior in enumerate(quartiles)
        ]
    stddev = greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, lit(_MIN_SPREADS[col_name])
    )
    return (col(col_name) - quartiles[1]) / stddev


def _sensor_fault_rates(samples_df: DataFrame) -> DataFrame:
    n_samples = F.count("*")
    n_readings = F.count(positive_or_null("heart_rate"))
    rates_df = samples_df.groupBy("activity_id").agg(
        n_samples.alias("samples"),
        (count_if(col("heart_rate") > _MAX_BPM) / n_samples).alias("heart_rate_spikes"),
        when(n_readings > 0, 1 - n_readings / n_samples).alias("heart_rate_dropouts"),
    )
    spike_counts_df = (
        position_spikes(Timeline(samples_df)).groupBy("activity_id").count()
    )
    joined_df = rates_df.join(spike_counts_df, "activity_id", "left")
    return joined_df.withColumn("position_spikes", col("count") / col("samples"))
