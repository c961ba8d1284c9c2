"""Upsert whole JSON records into a raw table, writing only the records that change.

Records are compared by digest, so change detection does not shuffle payloads. An incoming record
that is already stored is claimed instead of rewritten, and merging the same input again is a no-op.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from stridelake.functions.numbers import total
from stridelake.functions.paths import raw_path
from stridelake.lake import Lake
from stridelake.operators.dedup import keep_last
from stridelake.schemas import ACCOUNT_DAY_KEY, RAW_KEY

_OUTCOMES = ("inserted", "updated", "unchanged")
# Stored record metadata needed by the merge. The first field orders duplicates of a key.
_COPY_COLUMNS = ("position", "landing", "path", "seq", "is_owned", "version")


@dataclass(frozen=True)
class MergeCounts:
    """Merge metrics: input rows, records per outcome, and account days changed."""

    offered: int
    inserted: int
    updated: int
    unchanged: int
    dropped: int
    days_changed: int


def with_raw_path(records: DataFrame, category: str) -> DataFrame:
    """Add the ``path`` and ``position`` columns that order log records among stored records."""
    path = raw_path(category, *(col(name) for name in RAW_KEY))
    return records.withColumns({"path": path, "position": lit(0)})


def compare_records(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute the merge outcome for each key on the account days present in ``incoming``.

    The incoming row with the highest ``seq`` is used for each key. A row with a null ``seq`` brings
    its day into scope without supplying a record. ``outcome`` is inserted, updated or unchanged, or
    null if there is no incoming record. ``dropped`` counts stored records that are removed
    regardless of outcome: those without an id, and all but the last duplicate of an id.
    """
    versions = incoming.select(*RAW_KEY, "seq", "digest").unionByName(
        stored.select(*RAW_KEY, "position", "digest"), allowMissingColumns=True
    )
    new_digest = max_by("digest", "seq")
    old_digest = max_by("digest", "position")
    outcome = (
        when(new_digest.isNotNull() & old_digest.isNull(), "inserted")
        .when(new_digest != old_digest, "updated")
        .when(new_digest == old_digest, "unchanged")
    )
    stored_count = count("position")
    retained_count = (col("activity_id").isNotNull() & (stored_count > 0)).cast("long")
    per_key = versions.groupBy(*RAW_KEY).agg(
        F.max("seq").alias("seq"),
        F.max("position").alias("last_position"),
        (count("*") - stored_count).alias("offered"),
        outcome.alias("outcome"),
        (stored_count - retained_count).alias("dropped"),
    )
    return per_key.join(
        incoming.select(*ACCOUNT_DAY_KEY).distinct(), ACCOUNT_DAY_KEY, "left_semi"
    )


def summarize_day_changes(comparison: DataFrame) -> DataFrame:
    """Aggregate a comparison by account and day, flagging changed days with ``needs_write``."""
    return comparison.groupBy(*ACCOUNT_DAY_KEY).agg(
        F.sum("offered").alias("offered"),
        *(count_if(col("outcome") == name).alias(name) for name in _OUTCOMES),
        F.sum("dropped").alias("dropped"),
        bool_or(_is_modified()).alias("needs_write"),
    )


def merge_records(
    lake: Lake,
    category: str,
    incoming: DataFrame,
    redelivered: bool = False,
    by_version: bool = False,
) -> MergeCounts:
    """Upsert ``incoming`` into a raw table, following the rules of :func:`compare_records`.

    Days are merged independently, so an activity that moved to another day is kept on both.
    Set ``redelivered`` if the input may contain duplicate rows; this shuffles the new records.
    With ``by_version``, a row replaces the stored record if and only if its ``seq`` is higher.
    """
    table = lake.raw(category)
    incoming = with_raw_path(incoming, category)
    holdings = table.holdings(table.days_of(incoming))
    stored = holdings.select(
        *RAW_KEY, "digest", struct(*_COPY_COLUMNS).alias("position")
    )
    comparison = compare_records(incoming, stored).withColumnRenamed(
        "last_position", "last"
    )
    outcome, seq = col("outcome"), col("seq")
    is_newer = coalesce(seq > col("last.version"), seq.isNotNull())
    if by_version:
        outcome_by_seq = when(outcome == "inserted", outcome).when(is_newer, "updated")
        comparison = comparison.withColumn("outcome", outcome_by_seq)
    confirmed_seq = when((outcome == "unchanged") & is_newer, seq)
    is_write_skipped = (col("offered") > 0) & ~_is_inserted_or_updated()
    needs_claim = is_write_skipped & (~col("last.is_owned") | confirmed_seq.isNotNull())

    with lake.scratch("merge") as scratch:
        comparison, n_claimed = scratch.measure(comparison, count_if(needs_claim))
        totals = map(total, ("offered", *_OUTCOMES, "dropped"))
        merge_stats = summarize_day_changes(comparison).agg(
            *totals, count_if("needs_write")
        )
        counts = MergeCounts(*merge_stats.collect()[0])
        added = removed = claimed = None
        if counts.inserted or counts.updated:
            added = incoming.join(
                comparison.where(_is_inserted_or_updated()),
                [*RAW_KEY, "seq"],
                "left_semi",
            )
            added = keep_last(added, RAW_KEY, ["seq"]) if redelivered else added
        if counts.dropped:
            removed = _find_obsolete_records(stored, comparison.where(_is_modified()))
        elif counts.updated:
            removed = comparison.where(outcome == "updated").select(*RAW_KEY, "last.*")
        if n_claimed:
            confirmed_record = col("last").withField("seq", confirmed_seq)
            claimed = comparison.where(needs_claim).withColumn("last", confirmed_record)
            claimed = claimed.select(*RAW_KEY, "last.*")
        if counts.days_changed or n_claimed:
            table.land(added, removed, claimed)
    return counts


def _is_inserted_or_updated() -> Column:
    return coalesce(col("outcome") != "unchanged", lit(False))


def _is_modified() -> Column:
    return _is_inserted_or_updated() | (col("dropped") > 0)


def _find_obsolete_records(stored: DataFrame, changes: DataFrame) -> DataFrame:
    key_conditions = [
        col(f"old.{name}").eqNullSafe(col(f"edit.{name}")) for name in RAW_KEY
    ]
    is_obsolete = (
        _is_inserted_or_updated()
        | col("edit.activity_id").isNull()
        | (col("old.position") != col("edit.last"))
    )
    changes = changes.hint("merge").alias("edit")
    obsolete = stored.alias("old").join(
        changes, [*key_conditions, is_obsolete], "left_semi"
    )
    return obsolete.select(*RAW_KEY, "position.*")
