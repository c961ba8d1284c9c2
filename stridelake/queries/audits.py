"""Audits of a dataset's raw files and service logs."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.lake import Lake
from stridelake.plans import audits, transforms
from stridelake.plans.compaction import file_keys, file_records
from stridelake.plans.validation import filter_rejected
from stridelake.schemas import (
    CATEGORIES,
    DESCRIPTORS_JSON_SCHEMA,
    DETAILS,
    RECORDINGS,
    SUMMARIES,
)
from stridelake.scratch import materialize
from stridelake.sources.datasets import load, load_files, load_logs
from stridelake.sources.recordings import get_invalid_files, decode_recordings


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw files that a rebuild reads, in deduplication precedence order."""
    return audits.file_manifest(
        {category: load_files(spark, folder, category) for category in CATEGORIES}
    )


def validate_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each distinct feed row and quarantine rejected rows."""
    feed = load(spark, folder, "activity_feed")
    validated = materialize(audits.distinct_listings(feed).drop("record"))
    Lake.temporary(spark).quarantine(
        "listings", filter_rejected(validated), "validation"
    )
    return validated.select(
        "seq", "account_id", "activity_id", "day", "reject_reason", "deliveries"
    )


def validate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each distinct detail response."""
    return audits.distinct_responses(load(spark, folder, "detail_responses"))


def listing_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how late activities first appear in the feed, to size the ingest lookback window."""
    return audits.listing_delays(load(spark, folder, "activity_feed"))


def attach_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Match each listed activity to its detail response and download."""
    return audits.match_payloads(load_logs(spark, folder))


def changed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Report the changes that ingesting the feed would make to each stored day."""
    feed = load(spark, folder, "activity_feed")
    return audits.changed_days(feed, _load_file_records(spark, folder, SUMMARIES))


def missing_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Find known activities whose detail document or recording is not stored yet."""
    keys_by_category = {
        category: file_keys(load_files(spark, folder, category), category)
        for category in CATEGORIES
    }
    return audits.missing_payloads(load_logs(spark, folder), keys_by_category)


def unknown_metric_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the descriptor keys that the metrics table drops, by activity."""
    documents = transforms.parse_files(
        load_files(spark, folder, DETAILS), DESCRIPTORS_JSON_SCHEMA
    )
    return transforms.unknown_metric_keys(documents)


def quarantine_fit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the recordings that a rebuild must skip and return them with rejection reasons."""
    lake = Lake.temporary(spark)
    decoded = decode_recordings(_load_file_records(spark, folder, RECORDINGS))
    lake.quarantine("recordings", get_invalid_files(decoded), "validation")
    return lake.quarantined("recordings").drop("run")


def extract_archive_member(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status, name, size and hash of the recording in each downloaded archive."""
    return audits.archive_members(load(spark, folder, "fit_downloads"))


def summary_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift in stored summaries: changes in field presence and type."""
    return audits.field_drift(_load_file_records(spark, folder, SUMMARIES))


def superseded_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored summaries superseded by another record for the same activity."""
    return audits.superseded_records(_load_file_records(spark, folder, SUMMARIES))


def summary_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each activity's retroactive edits with their validity intervals."""
    return audits.summary_history(load(spark, folder, "activity_feed"))


def fit_message_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count the FIT messages in stored recordings by type."""
    return audits.count_message_types(
        decode_recordings(_load_file_records(spark, folder, RECORDINGS))
    )


def _load_file_records(spark: SparkSession, folder: str, category: str) -> DataFrame:
    return file_records(load_files(spark, folder, category), category)
