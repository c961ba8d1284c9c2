"""Replay a dataset's tables through the streaming jobs, and return each job's final result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from stridelake.lake import Lake
from stridelake.queries.landing import describe_summaries
from stridelake.schemas import RAW_KEY, SAMPLE_KEY
from stridelake.sources.datasets import load
from stridelake.streaming.feed import DailyTotals, DetailMatches, SyncSessions
from stridelake.streaming.replay import replay
from stridelake.streaming.samples import HeartRateEpisodes, SampleWindows
from stridelake.streaming.tables import (
    LiveActivityMetrics,
    LiveFitRecords,
    SummaryUpsertJob,
)


def stream_ingest_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into an empty lake and return the upserted raw summaries."""
    feed = load(spark, folder, "activity_feed")
    summaries = replay(
        SummaryUpsertJob(Lake.temporary(spark)), feed, arrival="fetched_at"
    )
    return describe_summaries(summaries).select(
        *RAW_KEY, "seq", "fetched_at", "activity_name", "field_count"
    )


def stream_fit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream recordings into a sample table and return statistics per activity."""
    files = load(spark, folder, "fit_files")
    samples = replay(
        LiveFitRecords(Lake.temporary(spark)), files, arrival="modified_at"
    )
    return samples.groupBy("activity_id").agg(
        *_sample_range_aggregates(),
        F.sum("heart_rate").alias("heart_rate_sum"),
        F.max("distance").alias("max_distance"),
    )


def stream_activity_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stream details into a metrics table and return each activity's current response and stats."""
    job = LiveActivityMetrics(Lake.temporary(spark))
    samples = replay(job, load(spark, folder, "detail_responses"), arrival="fetched_at")
    activity_stats = samples.groupBy("activity_id").agg(
        *_sample_range_aggregates(), avg("heart_rate").alias("avg_heart_rate")
    )
    return (
        job.current_responses()
        .join(activity_stats, "activity_id", "left")
        .fillna({"sample_count": 0})
    )


def stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily totals per account as activities are corrected or moved."""
    feed = load(spark, folder, "activity_feed")
    return replay(DailyTotals(Lake.temporary(spark)), feed, arrival="fetched_at")


def stream_sync_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's sync sessions with their row and reject counts."""
    feed = load(spark, folder, "activity_feed")
    return replay(SyncSessions(Lake.temporary(spark)), feed, arrival="fetched_at")


def stream_match_details(spark: SparkSession, folder: str) -> DataFrame:
    """Match listings to detail responses received within an hour and report the latency."""
    logs = [load(spark, folder, name) for name in ("activity_feed", "detail_responses")]
    return replay(DetailMatches(Lake.temporary(spark)), *logs, arrival="fetched_at")


def stream_sample_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate device samples over five-minute sliding windows with a one-minute slide."""
    samples = load(spark, folder, "fit_records").select(
        *SAMPLE_KEY, "heart_rate", "power", "speed"
    )
    return replay(SampleWindows(Lake.temporary(spark)), samples, arrival="timestamp")


def stream_heart_rate_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect episodes where heart rate stays at or above 160 bpm for at least a minute."""
    samples = load(spark, folder, "fit_records").select(*SAMPLE_KEY, "heart_rate")
    return replay(
        HeartRateEpisodes(Lake.temporary(spark)), samples, arrival="timestamp"
    )


def _sample_range_aggregates() -> list[Column]:
    return [
        count("*").alias("sample_count"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    ]
