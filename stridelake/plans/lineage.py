"""A lineage index mapping raw files to activities, and activities to month partitions.

It enables incremental refreshes and lets SQL queries rank streamed rows against stored ones. Only
runs committed by the typed table's last swap are visible, so the index and table stay consistent.
There are five kinds of entry:

* ``file``: a ``path`` in the tree, with its ``size`` and modification time; null size if deleted.
* ``record``: a ``path`` with a record of the activity, even if deduplication dropped that record.
* ``month``: a ``year`` and ``month`` in which the activity has rows.
* ``origin``: the ``version`` of one of its documents, or the last ``path`` of its device samples.
* ``sample``: a ``path`` with a sample at a ``timestamp``, if the activity has several such paths.

A run that rebuilds an activity writes all of its entries, superseding those of earlier runs.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stridelake.lake import Lake
from stridelake.operators.dedup import keep_last
from stridelake.operators.membership import KeySet
from stridelake.operators.shape import conform_to_schema
from stridelake.schemas import INT, LONG, STRING, TIMESTAMP_NTZ, struct_of
from stridelake.sources.runs import RunLog
from stridelake.sources.tree import LISTING_SCHEMA

_COLUMNS_BY_KIND = {
    "file": LISTING_SCHEMA.names,
    "record": ["activity_id", "path"],
    "month": ["activity_id", "year", "month"],
    "origin": ["activity_id", "version", "path"],
    "sample": ["activity_id", "timestamp", "path"],
}
_ENTRY_SCHEMA = struct_of(
    kind=STRING,
    run=LONG,
    activity_id=LONG,
    path=STRING,
    size=LONG,
    modified_ms=LONG,
    year=INT,
    month=INT,
    version=LONG,
    timestamp=TIMESTAMP_NTZ,
)


@dataclass(frozen=True)
class InputOffsets:
    """The offsets a table has consumed in the raw table (``landings``) and stream (``arrivals``)."""

    landings: int = 0
    arrivals: int = 0
    has_files: bool = False


def to_lineage_entries(kind: str, df: DataFrame) -> DataFrame:
    """Convert ``df`` to entries of ``kind``, using whichever of that kind's columns are present."""
    columns = [name for name in _COLUMNS_BY_KIND[kind] if name in df.columns]
    return conform_to_schema(
        df.select(lit(kind).alias("kind"), *columns), _ENTRY_SCHEMA
    )


def select_entries_by_kind(entries: DataFrame, kind: str) -> DataFrame:
    """Filter entries by ``kind`` and select only that kind's columns."""
    return entries.where(col("kind") == kind).select(_COLUMNS_BY_KIND[kind])


class Lineage:
    """A snapshot of a typed table's lineage index. ``runs`` is 0 if no job has built the table."""

    def __init__(self, lake: Lake, name: str):
        metadata = lake.typed(name).note()
        self._spark = lake.spark
        self._folder = f"{lake.root}/lineage/{name}"
        self.generation: int = metadata.get("generation", 0)
        self.runs: int = metadata.get("runs", 0)
        self.inputs = InputOffsets(**metadata.get("inputs", {}))

    def files(self) -> DataFrame:
        """Return the file listing that the table was built from."""
        return select_entries_by_kind(_current_files(self._entries()), "file")

    def of(self, activity_ids: KeySet, without: Sequence[str] = ()) -> DataFrame:
        """Return current entries for ``activity_ids``, skipping kinds in ``without`` at scan time.

        Do not exclude ``record``: only that kind identifies the run that deleted an activity.
        """
        entries = self._entries().where(
            col("kind").isin(sorted(_COLUMNS_BY_KIND.keys() - without))
        )
        return _current_activities(activity_ids.select(entries))

    def activities_in(self, paths: KeySet) -> DataFrame:
        """Return every ``activity_id`` that has ever had a record in one of ``paths``."""
        return paths.select(select_entries_by_kind(self._entries(), "record")).select(
            "activity_id"
        )

    def trace(self) -> DataFrame:
        """Map each ``path`` to its ``activity_id`` values and their month partitions."""
        entries = _current_activities(self._entries())
        records = (
            select_entries_by_kind(entries, "record").dropna(subset="path").distinct()
        )
        months = select_entries_by_kind(entries, "month").withColumnRenamed(
            "activity_id", "owner"
        )
        is_same_activity = col("activity_id").eqNullSafe(col("owner"))
        joined = records.join(months.hint("merge"), is_same_activity)
        return joined.select("path", "activity_id", "year", "month")

    def extend(
        self, entries: Iterable[DataFrame], offsets: InputOffsets, anew: bool
    ) -> dict:
        """Write a run, in a new generation if ``anew``, and return the metadata that commits it."""
        generation, run = (
            (self.generation + 1, 1) if anew else (self.generation, self.runs + 1)
        )
        run_entries = reduce(DataFrame.union, entries).withColumn("run", lit(run))
        self._log(generation).write(run, run_entries)
        return {"generation": generation, "runs": run, "inputs": asdict(offsets)}

    def _entries(self) -> DataFrame:
        return self._log(self.generation).read(self.runs)

    def _log(self, generation: int) -> RunLog:
        # Alternate between two folders to keep the old index until the new table is swapped in.
        folder = f"{self._folder}/{generation % 2}"
        return RunLog(
            self._spark,
            folder,
            _ENTRY_SCHEMA,
            _current_entries,
            ["kind", "activity_id"],
        )


def _current_entries(entries: DataFrame) -> DataFrame:
    return _current_files(entries).union(_current_activities(entries))


def _current_files(entries: DataFrame) -> DataFrame:
    files = keep_last(entries.where(col("kind") == "file"), ["path"], ["run"])
    return files.where(col("size").isNotNull())


def _current_activities(entries: DataFrame) -> DataFrame:
    entries = entries.where(col("kind") != "file")
    latest_runs = entries.groupBy(col("activity_id").alias("owner")).agg(
        F.max("run").alias("last_run")
    )
    is_latest_run = [
        col("activity_id").eqNullSafe(col("owner")),
        col("run") == col("last_run"),
    ]
    # Force a sort-merge join: sorted ids compress so well that Spark would broadcast a million.
    return entries.join(latest_runs.hint("merge"), is_latest_run, "left_semi")
