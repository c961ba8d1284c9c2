"""Roll back the landings of a bad ingest, such as one where the service returned incorrect data.

A rollback is committed as a new landing. It soft-deletes records added since the target landing and
restores those removed, so its cost is proportional to the changes and no day partition is
rewritten. A refresh picks it up from the change feed like any other landing, and it can itself be
rolled back.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, struct, when

from stridelake.lake import Lake
from stridelake.plans.compaction import last_compaction
from stridelake.sources.records import (
    RECORD_ADDRESS_COLUMNS,
    RECORD_LOCATION_COLUMNS,
    RawTable,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RollbackCounts:
    """The number of records restored and removed by a rollback."""

    restored: int
    withdrawn: int


def landing_history(lake: Lake, category: str) -> DataFrame:
    """Return the date range and record counts by change type for each non-empty ``landing``."""
    change_types = ("added", "removed", "claimed")
    by_landing = lake.raw(category).changes().groupBy("landing")
    return by_landing.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        *(count_if(col("change") == change).alias(change) for change in change_types),
    )


def roll_back(lake: Lake, category: str, to: int) -> RollbackCounts:
    """Restore a raw table's records to their state as of landing ``to``.

    Claims are preserved, so a claimed record that is kept or restored still survives deletion of
    its source file. The logs are not modified: until newer rows supersede the bad ones, ingesting
    the same days lands them again, as may a sync with new rows for the same activity.

    A rollback cannot go back past a vacuum that dropped records. Nor can it undo a compaction,
    since the table must stay in sync with the files; restore the files instead.
    """
    table = lake.raw(category)
    if to < (compaction_landing := last_compaction(lake, category)):
        raise ValueError(
            f"landing {compaction_landing} of {category} followed the files and must stay"
        )
    days = table.days_of(table.changes(after=to).where("change != 'claimed'"))
    with lake.scratch("rollback") as scratch:
        to_restore, n_restored = scratch.measure(
            table.removed_since(to, days), count("*")
        )
        to_remove, n_removed = scratch.measure(
            table.keys(days).where(f"landing > {to}"), count("*")
        )
        if n_restored or n_removed:
            table.land(_with_claims(table, to_restore), to_remove)
    counts = RollbackCounts(n_restored, n_removed)
    logger.info("%s back to landing %d: %s", category, to, counts)
    return counts


def _with_claims(table: RawTable, records: DataFrame) -> DataFrame:
    """Apply earlier claims to records that are being restored at a new address.

    Claims are read from the change feed, because ledger compaction drops removed records.
    """
    location = struct(*RECORD_LOCATION_COLUMNS)
    address = struct(*RECORD_ADDRESS_COLUMNS)
    claimed_by = col("claimed_by")
    claims = (
        table.changes().where("change = 'claimed'").select(location, "landing", "seq")
    )
    is_within_lifetime = (claimed_by > col("landing")) & (
        claimed_by < col("removed_by")
    )
    matched_claims = (
        claims.toDF("place", "claimed_by", "confirmed")
        .join(records, [location == col("place"), is_within_lifetime])
        .groupBy(address.alias("claimed"))
        .agg(F.max("confirmed").alias("confirmed"))
    )
    return records.join(matched_claims, address == col("claimed"), "left").withColumns(
        {
            "from_tree": when(col("claimed").isNull(), col("from_tree")),
            "seq": greatest("seq", "confirmed"),
        }
    )
