"""Impute calories for activities whose device did not report them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from stridelake.functions.numbers import clamp, positive_or_null
from stridelake.learning.fitting import (
    Predictions,
    fit_linear,
    piecewise_linear_basis,
    split_train_predict,
)
from stridelake.operators.quantiles import exact_quantiles
from stridelake.scratch import materialize

_HEART_RATE_KNOTS = (60, 90, 110, 130, 150, 190)
_SPEED_KNOTS = (0.3, 0.9, 1.6, 2.5, 4.0, 7.0, 12.0)


def predict_calories(activities_df: DataFrame) -> Predictions:
    """Predict calories for held-out activities and those with no reported value.

    The model regresses log calories per second on the sport's mean log rate, heart rate and speed.
    The baseline applies the overall median rate to every activity.
    """
    duration = col("duration_sec")
    calories = col("calories")
    train_df, inference_df = split_train_predict(
        activities_df.where(duration > 0), calories > 0
    )
    log_rate = log(try_divide(calories, duration))
    quantiles = {"low": 0.02, "usual": 0.5, "high": 0.999}
    quantiles_df = exact_quantiles(
        train_df.select(log_rate.alias("rate")), [], "rate", quantiles
    )
    low, median, high = quantiles_df.select(*quantiles).first()
    # Winsorize the label: a watch left running has a near-zero rate that would skew least squares.
    label = clamp(log_rate, low, high)
    sport_rates_df = materialize(
        train_df.groupBy("activity_type").agg(avg(label).alias("rate"))
    )

    def with_sport_rate(df: DataFrame) -> DataFrame:
        return df.join(sport_rates_df, "activity_type", "left")

    sport_offset = zeroifnull(col("rate") - median)
    heart_rate = positive_or_null("avg_hr")
    speed = positive_or_null("distance_m") / duration
    features = [
        sport_offset,
        when(heart_rate.isNull(), sport_offset).otherwise(0.0),
        *piecewise_linear_basis(heart_rate, _HEART_RATE_KNOTS),
        *piecewise_linear_basis(speed, _SPEED_KNOTS),
    ]
    prediction = fit_linear(with_sport_rate(train_df), label, features, weight=lit(1.0))
    scored_df = with_sport_rate(inference_df).withColumn("fitted", prediction)
    predictions_df = scored_df.select(
        "activity_id",
        calories.alias("actual_calories"),
        F.round(exp(clamp(col("fitted"), low, high)) * duration, 1).alias(
            "predicted_calories"
        ),
        (exp(lit(median)) * duration).alias("baseline"),
    )

    def median_absolute_error(predicted: Column) -> Column:
        return percentile_approx(
            F.abs(predicted - positive_or_null("actual_calories")), 0.5
        )

    return Predictions.assess(
        predictions_df,
        "predicted_calories",
        "median absolute error",
        median_absolute_error,
    )
