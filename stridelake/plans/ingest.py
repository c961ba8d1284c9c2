"""Ingest the service logs into the raw tables.

Every write is idempotent and depends only on stored state, so rerunning the same command recovers
from a failure at any point. Payload logs are filtered to the requested activities during the scan,
however many there are. Deduplication runs on ids, so only the selected payloads are shuffled. Every
listed key keeps its record even if the raw files are modified or deleted.

Key sets are joined to each other with a shuffle, since a broadcast collects one side on the driver.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, parse_json, sha2

from stridelake.functions.json_values import value_digest
from stridelake.functions.times import year_month
from stridelake.lake import Lake
from stridelake.operators.dedup import keep_last
from stridelake.operators.membership import KeySet
from stridelake.operators.shape import report_frame, union_relaxed
from stridelake.plans.compaction import compact, stored_keys
from stridelake.plans.feed_index import FeedIndex, in_date_range
from stridelake.plans.merging import MergeCounts, merge_records, with_raw_path
from stridelake.plans.validation import (
    filter_accepted,
    validate_feed,
    validate_responses,
    filter_rejected,
)
from stridelake.schemas import (
    CATEGORIES,
    DATE,
    DETAILS,
    LONG,
    RAW_KEY,
    RECORDINGS,
    SUMMARIES,
    struct_of,
)
from stridelake.sources.datasets import IndexableLogs, ServiceLogs
from stridelake.sources.partitioned import MonthTable

logger = logging.getLogger(__name__)

LEDGER_SCHEMA = struct_of(
    batch_month=DATE,
    valid_rows=LONG,
    rejected_rows=LONG,
    inserted=LONG,
    updated=LONG,
    unchanged=LONG,
    stored_keys=LONG,
)


def ingest(
    lake: Lake,
    logs: ServiceLogs,
    since: date | str,
    until: date | str | None = None,
    categories: Sequence[str] = CATEGORIES,
) -> dict[str, int]:
    """Ingest activities whose local day is between ``since`` and ``until`` (default: today).

    Loads summaries, then details, then recordings, and stops at the first error. Returns a count
    for each: valid listings, account days changed and recordings added, respectively.

    For indexable logs, only feed rows that are in the date range or not yet indexed are parsed.
    """
    first = _as_date(since)
    last = date.today() if until is None else _as_date(until)
    if unknown := set(categories) - set(CATEGORIES):
        raise ValueError(
            f"unknown categories {sorted(unknown)}; choose from {CATEGORIES}"
        )
    run = f"{first}_to_{last}"
    compact(lake, categories)
    counts = {}
    with lake.scratch("ingest") as scratch:
        if isinstance(logs, IndexableLogs):
            listings = FeedIndex(lake, logs.name).select(
                logs.feed, first, last, scratch
            )
        else:
            validated = scratch.materialize(select_date_range(logs.feed, first, last))
            lake.quarantine("listings", filter_rejected(validated), run)
            listings = filter_accepted(validated)
        if SUMMARIES in categories:
            counts[SUMMARIES] = land_summaries(lake, listings).offered
        if DETAILS in categories:
            counts[DETAILS] = land_details(
                lake, listings, logs.responses, run
            ).days_changed
        if RECORDINGS in categories:
            counts[RECORDINGS] = land_recordings(lake, listings, logs.downloads, run)
    logger.info("ingest %s: %s", run, counts)
    return counts


def ingest_by_month(lake: Lake, feed: DataFrame) -> DataFrame:
    """Ingest summaries in batches by fetch month and return a ledger of per-batch merge counts."""
    compact(lake, [SUMMARIES])
    key_count = stored_keys(lake, [SUMMARIES]).count()
    ledger = []
    with lake.scratch("syncs") as scratch:
        validated = (
            validate_feed(feed)
            .drop("record")
            .withColumns(year_month(col("fetched_at")))
        )
        staging_table = MonthTable(
            lake.spark, f"{scratch.path}/syncs", validated.schema
        )
        staging_table.append(validated)
        partitions_by_month = {
            date(*map(int, partition), 1): partition
            for partition in staging_table.partitions()
        }
        for month, partition in sorted(partitions_by_month.items()):
            batch = staging_table.read([partition])
            rejected_count = lake.quarantine(
                "listings", filter_rejected(batch), f"syncs_of_{month}"
            )
            counts = land_summaries(lake, filter_accepted(batch))
            key_count += counts.inserted
            outcomes = counts.inserted, counts.updated, counts.unchanged
            ledger.append((month, counts.offered, rejected_count, *outcomes, key_count))
    return report_frame(lake.spark, ledger, LEDGER_SCHEMA)


def select_date_range(feed: DataFrame, first: date, last: date) -> DataFrame:
    """Validate a feed and return the valid rows in a local date range, plus all rejected rows."""
    validated = validate_feed(feed).drop("record")
    return validated.where(
        in_date_range(first, last) | col("reject_reason").isNotNull()
    )


def land_summaries(lake: Lake, listings: DataFrame) -> MergeCounts:
    """Upsert the latest listing per account, day and id, fully replacing the stored summary."""
    counts = merge_records(lake, SUMMARIES, listings, redelivered=True)
    logger.info("%s: %s", SUMMARIES, counts)
    return counts


def land_details(
    lake: Lake, listings: DataFrame, responses: DataFrame, run: str
) -> MergeCounts:
    """Upsert each listed activity's latest valid document under the day of its summary.

    Requests without a valid response are quarantined, and any stored document is preserved.
    """
    with lake.scratch("details") as scratch:
        requests = scratch.materialize(
            choose_documents(requested_keys(listings), responses)
        )
        unmatched = requests.where(col("seq").isNull())
        reason = lit("no_usable_response").alias("reason")
        lake.quarantine("detail_requests", unmatched.select(*RAW_KEY, reason), run)
        fetched = _join_log_rows(
            requests, responses.withColumnRenamed("response_id", "seq")
        )
        documents = fetched.withColumn("digest", value_digest(parse_json("payload")))
        incoming = scratch.materialize(union_relaxed([documents, unmatched]))
        counts = merge_records(lake, DETAILS, incoming)
    logger.info("%s: %s", DETAILS, counts)
    return counts


def land_recordings(
    lake: Lake, listings: DataFrame, downloads: DataFrame, run: str
) -> int:
    """Insert each listed activity's first download, unvalidated, and return the number inserted.

    Recordings are write-once. One already copied from a file is claimed, even if it is corrupt.
    """
    table = lake.raw(RECORDINGS)
    should_claim = ~col("is_owned")
    stored = table.holdings(table.days_of(listings)).drop("digest")
    key_status = requested_keys(listings).join(stored.hint("merge"), RAW_KEY, "left")
    with lake.scratch("recordings") as scratch:
        key_status, claimed_count = scratch.measure(key_status, count_if(should_claim))
        missing_keys = key_status.where(col("is_owned").isNull()).select(*RAW_KEY)
        requests, inserted_count = scratch.measure(
            choose_recordings(missing_keys, downloads), count("seq")
        )
        unmatched = requests.where(col("seq").isNull())
        reason = lit("no_download").alias("reason")
        lake.quarantine("recording_requests", unmatched.select(*RAW_KEY, reason), run)
        new_records = None
        if inserted_count:
            fetched = _join_log_rows(
                requests, downloads.withColumnRenamed("download_id", "seq")
            )
            new_records = with_raw_path(fetched, RECORDINGS).withColumn(
                "digest", sha2("content", 256)
            )
        if inserted_count or claimed_count:
            table.land(
                new_records,
                claimed=key_status.where(should_claim) if claimed_count else None,
            )
    logger.info("%s: %d recordings added", RECORDINGS, inserted_count)
    return inserted_count


def requested_keys(listings: DataFrame) -> DataFrame:
    """Return the distinct account, day and id keys that need a document and a recording."""
    return listings.select(*RAW_KEY).distinct()


def choose_documents(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the activity's latest valid response id to each key as ``seq``; null if none."""
    valid_responses = filter_accepted(
        validate_responses(_filter_log_by_values(responses, keys, "activity_id"))
    )
    latest = valid_responses.groupBy("activity_id").agg(
        F.max("response_id").alias("seq")
    )
    return keys.join(latest.hint("merge"), "activity_id", "left")


def choose_recordings(keys: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add the activity's first successful download id to each key as ``seq``; null if none."""
    successful = _filter_log_by_values(downloads, keys, "activity_id").where(
        col("content").isNotNull()
    )
    first = successful.groupBy("activity_id").agg(F.min("download_id").alias("seq"))
    return keys.join(first.hint("merge"), "activity_id", "left")


def _join_log_rows(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Inner-join requests to the log on ``seq``, keeping the latest delivery of each log row."""
    deduplicated = keep_last(
        _filter_log_by_values(log, requests, "seq"), ["seq"], ["fetched_at"]
    )
    return requests.join(deduplicated.drop("activity_id"), "seq")


def _filter_log_by_values(log: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return the log rows whose ``column`` matches a non-null value in ``keys``."""
    return KeySet(keys.select(column).dropna()).select(log)


def _as_date(value: date | str) -> date:
    try:
        return value if isinstance(value, date) else date.fromisoformat(value)
    except ValueError:
        raise ValueError(f"not a date of the form YYYY-MM-DD: {value!r}") from None
