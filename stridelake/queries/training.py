"""Per-account training history queries over a dataset's activities."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.analytics import history, training
from stridelake.sources.datasets import load


def weekly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly training volume, including weeks with no activity."""
    return training.weekly_volume(load(spark, folder, "activities"))


def rolling_training_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compare rolling one-week and four-week training load for each day."""
    return training.rolling_training_load(load(spark, folder, "activities"))


def fitness_and_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute long-term fitness and short-term fatigue, carried forward from day to day."""
    return training.fitness_and_fatigue(load(spark, folder, "activities"))


def activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of consecutive active days."""
    return training.activity_streaks(load(spark, folder, "activities"))


def year_in_review(spark: SparkSession, folder: str) -> DataFrame:
    """Build a yearly training report from summaries and recordings."""
    activities = load(spark, folder, "activities")
    return training.year_in_review(activities, load(spark, folder, "fit_records"))


def personal_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the progression of personal distance records per sport."""
    return history.personal_records(load(spark, folder, "activities"))


def overlapping_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Find activities that overlap in time, such as when two devices record one workout."""
    return history.overlapping_activities(load(spark, folder, "activities"))


def speed_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the long-term trend in average speed per sport."""
    return history.speed_trend(load(spark, folder, "activities"))
