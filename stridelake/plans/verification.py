"""Verify the integrity of the raw tables and repair inconsistent records.

The change feed logs every commit separately from the payloads. Replaying it gives the records
expected in storage and the claims expected in the ledger. A data file that was deleted, restored
from a stale backup or duplicated is therefore detected per record, as one of:

* ``lost_record``: added and never removed, but not stored. Re-ingesting its key resolves this.
* ``surplus_record``: stored although it was removed or never added, or stored twice.
* ``damaged_payload``: the payload no longer matches its digest.
* ``lost_claim``: claimed by an ingest but missing from the ledger, so deleting its source file
  would also delete the record.

Payloads are hashed during the scan. Only keys are shuffled, partitioned by record location.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    parse_json,
    sha2,
    struct,
    try_parse_json,
    when,
    zeroifnull,
)

from stridelake.functions.json_values import value_digest
from stridelake.lake import Lake
from stridelake.operators.dedup import keep_last
from stridelake.operators.membership import KeySet
from stridelake.operators.shape import union_relaxed
from stridelake.plans.compaction import file_records
from stridelake.plans.validation import (
    filter_accepted,
    validate_feed,
    validate_responses,
)
from stridelake.schemas import CATEGORIES, DETAILS, RAW_KEY, RECORDINGS, SUMMARIES
from stridelake.scratch import ScratchDirectory
from stridelake.sources.datasets import ServiceLogs
from stridelake.sources.records import RECORD_LOCATION_COLUMNS
from stridelake.sources.tree import FileTree, select_raw_files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairCounts:
    """Counts of faults found and of records restored, removed or claimed by a repair."""

    found: int = 0
    restored: int = 0
    removed: int = 0
    claimed: int = 0

    @property
    def left(self) -> int:
        """Number of faults that could not be repaired from the logs or source files."""
        return self.found - self.restored - self.removed - self.claimed


def verify(
    lake: Lake, categories: Sequence[str] = CATEGORIES, payloads: bool = True
) -> DataFrame:
    """Return the ``category``, location and first ``problem`` of each faulty record, if any.

    ``seq`` identifies the log row that added or confirmed the record, and is null if there is none.
    If ``payloads`` is false, only keys are read and payload corruption is not detected. An
    unreadable data file or a missing change feed directory fails the job with an error naming it.
    """
    return union_relaxed(
        _find_faults(lake, category, payloads).select(
            lit(category).alias("category"), *RECORD_LOCATION_COLUMNS, "problem", "seq"
        )
        for category in categories
    )


def repair(
    lake: Lake, logs: ServiceLogs | None = None, categories: Sequence[str] = CATEGORIES
) -> dict[str, RepairCounts]:
    """Repair the faults found by :func:`verify`, in one commit per category.

    A record is restored from the log row that added or confirmed it. A record without a ``seq`` is
    restored from its source file, if the file still has the same id at that position. Deleted
    records that reappeared are removed again, and missing claims are recreated. Records with no
    source are left unchanged, even if corrupt. The next refresh picks up the changes.
    """
    counts = {}
    for category in categories:
        with lake.scratch("repair") as scratch:
            counts[category] = _repair(lake, category, logs, scratch)
        logger.info("%s: %s", category, counts[category])
    return counts


def _find_faults(lake: Lake, category: str, payloads: bool) -> DataFrame:
    table = lake.raw(category)
    change_feed = table.changes()
    stored = table.holdings().select(
        *RECORD_LOCATION_COLUMNS, "landing", "is_owned", col("version").alias("seq")
    )
    events = [change_feed, stored.withColumn("change", lit("held"))]
    if payloads:
        corrupt = table.read().where(~_is_intact(category))
        events.append(
            corrupt.select(*RECORD_LOCATION_COLUMNS, lit("damaged").alias("change"))
        )

    def latest_event(change: str, *fields: str) -> Column:
        return F.max(when(col("change") == change, struct("landing", *fields))).alias(
            change
        )

    def count_events(change: str) -> Column:
        return count_if(col("change") == change)

    events_by_location = union_relaxed(events).groupBy(*RECORD_LOCATION_COLUMNS)
    record_states = events_by_location.agg(
        latest_event("added", "seq"),
        latest_event("removed"),
        latest_event("claimed", "seq"),
        latest_event("held", "seq", "is_owned"),
        (count_events("added") - count_events("removed")).alias("n_announced"),
        count_events("held").alias("n_held"),
        count_events("damaged").alias("n_damaged"),
    )
    faults = _classify_faults(record_states).dropna(subset="problem").alias("fault")
    reingested_condition = [
        *(col(f"fault.{name}") == col(f"later.{name}") for name in RAW_KEY),
        col("later.landing") > col("fault.landing"),
        col("problem") == "lost_record",
    ]
    return faults.join(
        change_feed.where("change = 'added'").alias("later"),
        reingested_condition,
        "left_anti",
    )


def _classify_faults(record_states: DataFrame) -> DataFrame:
    added_commit = col("added.landing")
    removed_commit = zeroifnull("removed.landing")
    # A commit removes only older records, so a replacement added in the same commit should exist.
    is_expected = coalesce(added_commit >= removed_commit, lit(False))
    is_claimed = coalesce(col("claimed.landing") > added_commit, lit(False))
    version = greatest("added.seq", when(is_claimed, col("claimed.seq")))
    is_in_ledger = col("held.is_owned") & col("held.seq").eqNullSafe(version)
    n_expected = greatest("n_announced", is_expected.cast("long"))
    problem = (
        when(is_expected & ~added_commit.eqNullSafe(col("held.landing")), "lost_record")
        .when(col("n_held") > n_expected, "surplus_record")
        .when(col("n_damaged") > 0, "damaged_payload")
        .when(is_expected & is_claimed & ~is_in_ledger, "lost_claim")
    )
    return record_states.select(
        *RECORD_LOCATION_COLUMNS,
        added_commit,
        problem.alias("problem"),
        when(is_expected, version).alias("seq"),
        is_expected.alias("is_due"),
        is_claimed.alias("is_claimed"),
        ((n_expected == 0) & (removed_commit > col("held.landing"))).alias(
            "is_revived"
        ),
    )


def _is_intact(category: str) -> Column:
    digest = col("digest")
    if category == RECORDINGS:
        return digest.eqNullSafe(sha2("content", 256))
    # Records loaded from files are stored exactly as they were hashed, so they need no parsing.
    matches_raw_payload = digest.eqNullSafe(sha2("payload", 256))
    return matches_raw_payload | digest.eqNullSafe(
        value_digest(try_parse_json("payload"))
    )


def _repair(
    lake: Lake, category: str, logs: ServiceLogs | None, scratch: ScratchDirectory
) -> RepairCounts:
    table = lake.raw(category)
    is_lost_claim = col("problem") == "lost_claim"
    aggregates = count("*"), count_if("is_revived"), count_if(is_lost_claim)
    faults, n_faults, n_reappeared, n_lost_claims = scratch.measure(
        _find_faults(lake, category, True), *aggregates
    )
    if not n_faults:
        return RepairCounts()

    to_restore = faults.where(col("is_due") & ~is_lost_claim).select(
        *RECORD_LOCATION_COLUMNS, "seq", "is_claimed"
    )
    sources = [
        _recover_from_files(lake, category, to_restore.where("seq IS NULL"), scratch)
    ]
    if logs:
        sources.append(
            _recover_from_logs(logs, category, to_restore.where("seq IS NOT NULL"))
        )
    restored, n_restored = scratch.measure(union_relaxed(sources), count("*"))
    if n_restored or n_reappeared or n_lost_claims:
        locations_to_clear = restored.select(RECORD_LOCATION_COLUMNS).union(
            faults.where("is_revived").select(RECORD_LOCATION_COLUMNS)
        )
        keys_to_remove = (
            KeySet(locations_to_clear)
            .select(table.keys(table.days_of(faults)))
            .distinct()
        )
        table.land(
            restored,
            keys_to_remove,
            faults.where(is_lost_claim) if n_lost_claims else None,
        )
    return RepairCounts(n_faults, n_restored, n_reappeared, n_lost_claims)


def _recover_from_files(
    lake: Lake, category: str, to_restore: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    files = FileTree(lake.file_root, scratch).open_rows(to_restore, missing_ok=True)
    records = file_records(select_raw_files(files.contents(), category), category).drop(
        "record"
    )
    location = struct(*RECORD_LOCATION_COLUMNS)
    from_tree = when(~col("is_claimed"), True)
    target_locations = to_restore.select(
        location.alias("place"), from_tree.alias("from_tree")
    )
    return records.join(target_locations, location == col("place")).drop("place")


def _recover_from_logs(
    logs: ServiceLogs, category: str, to_restore: DataFrame
) -> DataFrame:
    """Recover records by both key and ``seq``, so unrelated logs cannot restore the wrong one."""
    sequence_numbers = KeySet(to_restore.select("seq"))
    join_keys = ["activity_id", "seq"]
    if category == SUMMARIES:
        log_rows = filter_accepted(
            validate_feed(sequence_numbers.select(logs.feed))
        ).drop("record")
        join_keys = [*RAW_KEY, "seq"]
    elif category == DETAILS:
        responses = sequence_numbers.select(
            logs.responses.withColumnRenamed("response_id", "seq")
        )
        digest = value_digest(parse_json("payload"))
        log_rows = filter_accepted(validate_responses(responses)).withColumn(
            "digest", digest
        )
    else:
        downloads = sequence_numbers.select(
            logs.downloads.withColumnRenamed("download_id", "seq")
        )
        log_rows = downloads.dropna(subset="content").withColumn(
            "digest", sha2("content", 256)
        )
    return to_restore.join(keep_last(log_rows, join_keys, ["fetched_at"]), join_keys)
