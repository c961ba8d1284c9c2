"""Impute missing heart rate readings from movement data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, try_divide, when

from stridelake.analytics.timeline import TIME_ORDER, Timeline, trailing_sum
from stridelake.functions.numbers import clamp, positive_or_null
from stridelake.functions.times import epoch_seconds, from_epoch_seconds
from stridelake.learning.fitting import (
    Predictions,
    fit_linear,
    is_training_row,
    with_presence_indicator,
    piecewise_linear_basis,
    split_train_predict,
)
from stridelake.schemas import SAMPLE_KEY
from stridelake.scratch import materialize

_SIGNALS = ("speed", "cadence", "power")
_PLAUSIBLE_BPM = (30.0, 230.0)

# Resampling interval. Averaging over it smooths the signals and greatly reduces the row count.
_STEP_SEC = 30

# Approximate lag between a change in effort and the heart rate response.
_RESPONSE_SEC = 60

_SPEED_KNOTS = (0.0, 0.5, 0.85, 1.0, 1.25, 1.6, 1.9, 2.3, 2.8, 4.0, 6.0, 9.0)
_CADENCE_KNOTS = (0, 25, 45, 55, 65, 75, 85, 95)
_ELAPSED_KNOTS = (0, 30, 60, 120, 600, 3600)


def predict_heart_rate(timeline: Timeline) -> Predictions:
    """Predict heart rate for samples in held-out activities and samples with no reading.

    A recording's mean speed and cadence are a proxy for its sport and set the base level. The
    prediction then adjusts for effort over the last minute and elapsed time. Heart rate is never
    used as a feature. The baseline always predicts the mean of the training samples.
    """
    bpm = col("heart_rate")
    features_df = materialize(_movement_features(_resample_timeline(timeline)))
    train_df, _ = split_train_predict(features_df, bpm > 0)
    features = [
        *piecewise_linear_basis(col("usual_speed"), _SPEED_KNOTS),
        *piecewise_linear_basis(col("usual_cadence"), _CADENCE_KNOTS),
        *piecewise_linear_basis(col("elapsed"), _ELAPSED_KNOTS),
    ]
    for signal in _SIGNALS:
        features += with_presence_indicator(clamp(col(f"relative_{signal}"), -1.0, 1.0))
    prediction = fit_linear(train_df, bpm, features, weight=col("readings"))
    scored_df = features_df.select(*SAMPLE_KEY, F.round(prediction, 1)).toDF(
        "activity_id", "step", "fitted"
    )
    mean_bpm = train_df.agg(F.sum(bpm * col("readings")) / F.sum("readings")).first()[0]
    inference_df = (
        timeline.where(~is_training_row(bpm > 0))
        .chunked()
        .withColumn("step", _step_start())
    )
    predictions_df = inference_df.join(
        materialize(scored_df), ["activity_id", "step"]
    ).select(
        *SAMPLE_KEY,
        bpm.alias("actual_heart_rate"),
        clamp(col("fitted"), *_PLAUSIBLE_BPM).alias("predicted_heart_rate"),
        lit(mean_bpm).alias("baseline"),
    )

    def mae(predicted: Column) -> Column:
        return avg(F.abs(predicted - positive_or_null("actual_heart_rate")))

    return Predictions.assess(
        predictions_df, "predicted_heart_rate", "mean absolute error", mae
    )


def _step_start() -> Column:
    return from_epoch_seconds(
        floor(epoch_seconds(col("timestamp")) / _STEP_SEC) * _STEP_SEC
    )


def _resample_timeline(timeline: Timeline) -> Timeline:
    """Average the signals and count the heart rate ``readings`` in each resampling interval."""
    grouped = timeline.chunked().groupBy(
        "activity_id", _step_start().alias("timestamp")
    )
    resampled_df = grouped.agg(
        avg(positive_or_null("heart_rate")).alias("heart_rate"),
        count(positive_or_null("heart_rate")).alias("readings"),
        *(avg(signal).alias(signal) for signal in _SIGNALS),
    )
    return Timeline(materialize(resampled_df), timeline.chunk_sec)


def _movement_features(timeline: Timeline) -> DataFrame:
    """Add elapsed time, per-recording signal means and 1-minute rolling means relative to them."""
    not_margin = ~col("is_margin")
    aggs = {"first_second": (F.min, col("second"))}
    for signal in _SIGNALS:
        reading = when(not_margin, positive_or_null(signal))
        aggs[f"{signal}_sum"] = F.sum, reading
        aggs[f"{signal}_count"] = F.sum, reading.isNotNull().cast("long")
    df = TIME_ORDER.with_totals(timeline.with_margins(_RESPONSE_SEC - 1), **aggs)

    features = {"elapsed": col("second") - col("first_second")}
    for signal in _SIGNALS:
        value = col(signal)
        activity_mean = try_divide(f"{signal}_sum", f"{signal}_count")
        rolling_mean = try_divide(
            trailing_sum(value, _RESPONSE_SEC),
            trailing_sum(value.isNotNull().cast("long"), _RESPONSE_SEC),
        )
        features[f"usual_{signal}"] = activity_mean
        features[f"relative_{signal}"] = rolling_mean / activity_mean - 1
    return (
        df.withColumns(features)
        .where(not_margin)
        .select(*timeline.samples.columns, *features)
    )
