"""Time-series metrics for each recording in a dataset."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.analytics import efforts, heart, phases, sensors, terrain, tracks
from stridelake.analytics.timeline import Timeline
from stridelake.sources.datasets import load


def time_in_heart_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each activity's time in the user's heart-rate zones."""
    return heart.time_in_zones(
        _load_timeline(spark, folder), load(spark, folder, "heart_zones")
    )


def rolling_heart_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth heart rate over a trailing one-minute window and compute sample-to-sample changes."""
    return heart.rolling_heart_rate(_load_timeline(spark, folder))


def resample_heart_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Resample heart rate to one-second intervals, filling short gaps."""
    return heart.resample_heart_rate(_load_timeline(spark, folder))


def aerobic_decoupling(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the speed-to-heart-rate ratio between the two halves of each recording."""
    return heart.aerobic_decoupling(_load_timeline(spark, folder))


def recording_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Split recordings at pauses, reporting moving time and elapsed time separately."""
    return efforts.recording_segments(_load_timeline(spark, folder))


def kilometre_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute kilometre splits with time, pace and heart rate."""
    return efforts.kilometre_splits(_load_timeline(spark, folder))


def best_efforts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the fastest 400 m, 1 km, 5 km and 10 km segments in each recording."""
    return efforts.best_efforts(_load_timeline(spark, folder))


def power_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum mean power over durations from one second to twenty minutes."""
    return efforts.power_curve(_load_timeline(spark, folder))


def weighted_power(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each power recording's intensity, giving more weight to high-power surges."""
    return efforts.weighted_power(_load_timeline(spark, folder))


def detect_workout_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each recording's warm-up, work, recovery and cool-down phases."""
    return phases.workout_phases(_load_timeline(spark, folder))


def sensor_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals where a sensor stopped reporting and later resumed."""
    return sensors.sensor_dropouts(_load_timeline(spark, folder))


def downsample_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample chart samples to one row per minute."""
    return sensors.downsample_metrics(load(spark, folder, "activity_metrics"))


def metrics_asof_fit(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each chart sample to the latest device sample at or before it."""
    metrics = load(spark, folder, "activity_metrics")
    return sensors.align_with_device(metrics, load(spark, folder, "fit_records"))


def elevation_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute ascent and descent from samples, ignoring noise below three metres."""
    return terrain.elevation_gain(_load_timeline(spark, folder))


def detect_climbs(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sustained climbs in each recording, tolerating noise and small dips."""
    return terrain.detect_climbs(_load_timeline(spark, folder))


def track_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each track's length and bounding box, and whether it forms a loop."""
    return tracks.track_geometry(_load_timeline(spark, folder))


def position_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect GPS outliers where the position jumps off the track and immediately returns."""
    return tracks.position_spikes(_load_timeline(spark, folder))


def simplify_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify each track for map display, with a tolerance of about ten metres."""
    return tracks.simplify_tracks(_load_timeline(spark, folder))


def _load_timeline(spark: SparkSession, folder: str) -> Timeline:
    return Timeline(load(spark, folder, "fit_records"))
