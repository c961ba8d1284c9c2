"""Reports across a dataset's typed tables."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.analytics import inventory, reports, sensors
from stridelake.queries.lakes import lake_with_typed_tables
from stridelake.schemas import TYPED_TABLE_SCHEMAS
from stridelake.sources.datasets import load


def table_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return row and distinct activity counts, time range and max heart rate per typed table."""
    return inventory.table_totals(
        {name: load(spark, folder, name) for name in TYPED_TABLE_SCHEMAS}
    )


def sample_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find activities without samples and orphaned samples without an activity."""
    return inventory.sample_coverage(
        *(load(spark, folder, name) for name in TYPED_TABLE_SCHEMAS)
    )


def sample_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each activity's timestamps found in device samples only, chart samples only or both."""
    metrics = load(spark, folder, "activity_metrics")
    return inventory.sample_key_overlap(load(spark, folder, "fit_records"), metrics)


def unified_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Union device and chart samples for analyses that can use either source."""
    metrics = load(spark, folder, "activity_metrics")
    return inventory.union_samples(load(spark, folder, "fit_records"), metrics)


def metric_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the chart metrics recorded for each sport and their value ranges."""
    metrics = load(spark, folder, "activity_metrics")
    return inventory.metric_coverage(metrics, load(spark, folder, "activities"))


def reconcile_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile reported distance and heart rate against device samples."""
    activities = load(spark, folder, "activities")
    return inventory.reconcile_summaries(activities, load(spark, folder, "fit_records"))


def long_runs_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the long runs in March 2024, scanning only that partition of the stored table."""
    lake = lake_with_typed_tables(spark, folder, ["activities"])
    return reports.long_runs(lake.typed("activities").read(), year=2024, month=3)


def distance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up distance and time by sport, year and month, with subtotals and a grand total."""
    return reports.distance_rollup(load(spark, folder, "activities"))


def distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact distance quantiles per sport."""
    return reports.distance_quantiles(load(spark, folder, "activities"))


def longest_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten longest activities by distance."""
    return reports.longest_activities(load(spark, folder, "activities"))


def longer_than_type_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return activities that are longer than the mean for their sport."""
    return reports.longer_than_type_mean(load(spark, folder, "activities"))


def activity_log_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Format each activity for display in a training log."""
    return reports.log_labels(load(spark, folder, "activities"))


def samples_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sensor statistics by sport and local month."""
    activities = load(spark, folder, "activities")
    return sensors.samples_by_type(load(spark, folder, "fit_records"), activities)


def approx_sensor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate heart rate, speed and power percentiles per sport over all device samples."""
    activities = load(spark, folder, "activities")
    return sensors.sensor_quantiles(load(spark, folder, "fit_records"), activities)


def running_form_by_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stride, cadence and ground contact by account and speed band."""
    metrics = load(spark, folder, "activity_metrics")
    return sensors.running_form_by_speed(metrics, load(spark, folder, "activities"))
