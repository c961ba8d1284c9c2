"""Retire a tree of raw files without data loss.

Deleting a file also removes its records from the raw table, unless they are claimed in the ledger.
An ingest only claims records that the service still lists. :func:`plan_retirement` reports the
unclaimed records that would be lost with each file, and :func:`adopt` claims them. Deleting the
files is left to their owner.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from stridelake.lake import Lake
from stridelake.operators.shape import union_relaxed
from stridelake.plans.compaction import RawLayer, compact
from stridelake.schemas import CATEGORIES
from stridelake.scratch import ScratchDirectory

logger = logging.getLogger(__name__)


def plan_retirement(
    lake: Lake, scratch: ScratchDirectory, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compact the file tree and report ``is_retirable`` for each ``category`` and ``path``.

    ``records_claimed`` counts records that would remain if the file were deleted, and
    ``records_at_risk`` counts those that would be lost. Records replaced or dropped by an ingest
    count as neither. No stored payloads are read. The result is valid for the lifetime of
    ``scratch``.
    """
    is_owned, plans = col("is_owned"), []
    for category in categories:
        layer = RawLayer(lake, category, scratch, whole=True)
        layer.compact()
        records_by_path = layer.table.holdings().where("from_tree").groupBy("path")
        counts = records_by_path.agg(
            count_if(is_owned).alias("records_claimed"),
            count_if(~is_owned).alias("records_at_risk"),
        )
        files = layer.listing.select("path").join(counts, "path", "left").fillna(0)
        plans.append(files.select(lit(category).alias("category"), "*"))
    plan = union_relaxed(plans).withColumn("is_retirable", col("records_at_risk") == 0)
    return scratch.materialize(plan)


def adopt(
    lake: Lake, until: date | None = None, categories: Sequence[str] = CATEGORIES
) -> dict[str, int]:
    """Claim all records that still depend on their source file, and return counts per category.

    With ``until``, only files up to and including that day are adopted. Records without an id and
    superseded duplicates are also claimed, so a rebuild produces the same tables with or without
    the files. Later edits to a file no longer affect its adopted records. Apart from compaction,
    only the ledger and the change feed are written, and a second run is a no-op.
    """
    compact(lake, categories)
    is_in_range = lit(True) if until is None else col("day") <= until
    counts = {}
    for category in categories:
        table = lake.raw(category)
        with lake.scratch("adopt") as scratch:
            unclaimed = table.holdings().where(is_in_range & ~col("is_owned"))
            unclaimed, counts[category] = scratch.measure(unclaimed, count("*"))
            if counts[category]:
                table.land(claimed=unclaimed)
        logger.info("%s: %d records adopted", category, counts[category])
    return counts
