"""Models fitted to a dataset's typed tables. Held-out scores are printed to standard error."""

import sys

from pyspark.sql import DataFrame, SparkSession

from stridelake.analytics.timeline import Timeline
from stridelake.learning import calories, heart_rate, outliers, sports, workouts
from stridelake.learning.fitting import Predictions
from stridelake.sources.datasets import load


def classify_activity_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the sport of each held-out or unlabelled activity."""
    return _report_predictions(
        "sport", sports.classify_sport(load(spark, folder, "activities"))
    )


def predict_calories(spark: SparkSession, folder: str) -> DataFrame:
    """Predict calories for activities that are held out or have no calorie value."""
    return _report_predictions(
        "calories", calories.predict_calories(load(spark, folder, "activities"))
    )


def predict_heart_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Predict heart rate for samples that are held out or have no reading."""
    timeline = Timeline(load(spark, folder, "fit_records"))
    return _report_predictions("heart rate", heart_rate.predict_heart_rate(timeline))


def cluster_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Group workouts into six clusters, such as short and hard or long and easy."""
    return workouts.cluster_workouts(load(spark, folder, "activities"))


def comparable_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Find each activity's five nearest neighbours in the same account's history of that sport."""
    return workouts.find_similar_workouts(load(spark, folder, "activities"))


def flag_unusual_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each activity's outlier score within its account and sport, with the reason."""
    activities = load(spark, folder, "activities")
    return outliers.flag_unusual_activities(
        activities, load(spark, folder, "fit_records")
    )


def _report_predictions(model_name: str, predictions: Predictions) -> DataFrame:
    print(f"{model_name}, {predictions.report()}", file=sys.stderr)
    return predictions.rows
