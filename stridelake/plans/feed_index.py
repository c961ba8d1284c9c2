"""Index feed rows by local day so that an ingest can skip parsing rows outside its date range.

A row's day is only available in its JSON payload, and uploads can arrive weeks late, so neither
sequence numbers nor arrival times are a usable proxy. Each ingest finds unindexed rows using only
the ``seq`` column, parses them along with the indexed rows in its range, and adds them to the index.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_if, when

from stridelake.lake import Lake
from stridelake.operators.masks import (
    to_bitmasks,
    merge_masks,
    explode_masks,
    subtract_masks,
)
from stridelake.operators.membership import KeySet
from stridelake.plans.validation import filter_accepted, validate_feed, filter_rejected
from stridelake.schemas import DATE, LONG, struct_of
from stridelake.scratch import ScratchDirectory
from stridelake.sources.runs import RunLog

# Invalid rows are indexed with a null day.
_MASKS_SCHEMA = struct_of(day=DATE, block=LONG, bits=LONG)


def in_date_range(start_date: date, end_date: date) -> Column:
    """Return a predicate that checks whether ``day`` is within an inclusive date range."""
    return col("day").between(start_date.isoformat(), end_date.isoformat())


class FeedIndex:
    """A persistent day-to-row index for a named feed."""

    def __init__(self, lake: Lake, name: str):
        self._lake, self._name = lake, name
        self._log = RunLog(
            lake.spark, f"{lake.root}/feeds/{name}", _MASKS_SCHEMA, merge_masks, ["day"]
        )

    def select(
        self,
        feed: DataFrame,
        start_date: date,
        end_date: date,
        scratch: ScratchDirectory,
    ) -> DataFrame:
        """Validate the feed and return the valid rows whose local day is in the date range.

        Invalid rows are quarantined when first seen and never parsed again.
        """
        last_run = self._log.last()
        in_range = in_date_range(start_date, end_date)
        unindexed_count = None
        if last_run:
            indexed = self._log.read(last_run)
            unindexed = subtract_masks(to_bitmasks(feed, "seq"), indexed.drop("day"))
            required_masks = unindexed.unionByName(
                indexed.where(in_range), allowMissingColumns=True
            )
            required_masks, unindexed_count = scratch.measure(
                required_masks, count_if(col("day").isNull())
            )
            feed = KeySet(explode_masks(required_masks, "seq")).select(feed)

        is_valid = col("reject_reason").isNull()
        pruned_columns = {
            name: when(in_range | ~is_valid, col(name))
            for name in ("payload", "digest")
        }
        validated = scratch.materialize(
            validate_feed(feed).drop("record").withColumns(pruned_columns)
        )
        if unindexed_count != 0:
            self._lake.quarantine(
                "listings",
                filter_rejected(validated),
                f"feed_{self._name}_{last_run + 1}",
            )
            rows_to_index = validated.withColumn("day", when(is_valid, col("day")))
            self._log.write(
                last_run + 1, merge_masks(to_bitmasks(rows_to_index, "seq", ["day"]))
            )
        return filter_accepted(validated).where(in_range)

    def days(self) -> DataFrame:
        """Return each indexed ``day`` with its distinct row count as ``feed_rows``."""
        masks = merge_masks(self._log.read(self._log.last()))
        return masks.groupBy("day").agg(F.sum(bit_count("bits")).alias("feed_rows"))
