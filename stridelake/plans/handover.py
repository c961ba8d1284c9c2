"""Reconcile streaming and batch writes to the two sample tables.

Both use the same precedence rules. An activity's chart samples come from its document with the
highest response id, and documents found only in files rank lowest. A device sample comes from the
last path with a sample at that timestamp. Arrival order only breaks ties when a path or response
is delivered twice.

A stream numbers its committed micro-batches. A rebuild or refresh consumes them like raw data and
stores the last batch id in the table metadata as an offset. SQL queries then merge in only the
batches after that offset, and read the table directly when there are none.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from stridelake.filesystem import find_last_sequence_number, touch
from stridelake.lake import Lake
from stridelake.operators.dedup import keep_last
from stridelake.operators.membership import KeySet
from stridelake.plans.lineage import Lineage, select_entries_by_kind
from stridelake.schemas import SAMPLE_KEY

Filter = Callable[[DataFrame], DataFrame]


def all_rows(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, as a no-op filter."""
    return rows


class StreamedSamples:
    """A typed table's streamed samples, up to the last committed batch id (``arrivals``)."""

    def __init__(self, lake: Lake, name: str):
        self._lake, self._name = lake, name
        self._table = lake.streamed(name)
        self.arrivals = find_last_sequence_number(lake.spark, self._marker)

    def add(
        self,
        samples: DataFrame,
        documents: DataFrame | None = None,
        last_by: Sequence[str] = (),
    ) -> None:
        """Write a micro-batch idempotently. It becomes visible only once fully written.

        ``last_by`` breaks ties between samples in the batch with the same activity and timestamp.
        """
        batch_id = self.arrivals + 1
        if documents is not None:
            self._table.in_force.write(documents.withColumn("arrival", lit(batch_id)))
        self._table.write(samples.withColumn("arrival", lit(batch_id)), last_by)
        touch(self._lake.spark, self._marker(batch_id))
        self.arrivals = batch_id

    def samples(self, offset: int = 0, only: Filter = all_rows) -> DataFrame:
        """Return deduplicated samples from batches after ``offset``, with their path or response."""
        return self._table.read(among=self._among(offset, only)).drop("arrival")

    def candidates(self, offset: int = 0, only: Filter = all_rows) -> DataFrame:
        """Return the input to :meth:`samples` before deduplication, including ``arrival``."""
        return self._table.candidates(self._among(offset, only))

    def activities(self, offset: int) -> DataFrame:
        """Return the distinct ``activity_id`` values in batches after ``offset``."""
        stored = (self._table.in_force or self._table).stored.read()
        return self._among(offset, all_rows)(stored).select("activity_id").distinct()

    def newer_than(
        self, known_versions: DataFrame, offset: int = 0, only: Filter = all_rows
    ) -> DataFrame:
        """Return ``activity_id`` and ``version`` of streamed documents newer than all known ones."""
        streamed = self._table.in_force.read(among=self._among(offset, only))
        existing = known_versions.select(col("activity_id").alias("rival"), "version")
        is_superseded = [
            col("activity_id") == col("rival"),
            col("response_id") <= col("version"),
        ]
        newer_documents = streamed.join(existing, is_superseded, "left_anti")
        return newer_documents.select(
            "activity_id", col("response_id").alias("version")
        )

    def _among(self, offset: int, only: Filter) -> Filter:
        return lambda rows: only(
            rows.where(col("arrival").between(offset + 1, self.arrivals))
        )

    def _marker(self, batch_id: int) -> str:
        return f"{self._lake.root}/live/{self._name}/arrivals/{batch_id}"


def read_with_streamed_batches(lake: Lake, name: str) -> DataFrame | None:
    """Return a typed table merged with its unconsumed batches, or ``None`` if there are none."""
    lineage = Lineage(lake, name)
    stream = StreamedSamples(lake, name)
    if stream.arrivals <= lineage.inputs.arrivals:
        return None
    merge = _merge_documents if name == "activity_metrics" else _merge_recordings
    return merge(lake.typed(name).read(), stream, lineage)


def _merge_documents(
    stored: DataFrame, stream: StreamedSamples, lineage: Lineage
) -> DataFrame:
    offset = lineage.inputs.arrivals
    origins = select_entries_by_kind(
        lineage.of(KeySet(stream.activities(offset))), "origin"
    )
    updated_ids = KeySet(stream.newer_than(origins, offset).select("activity_id"))
    return updated_ids.reject(stored).union(
        updated_ids.select(stream.samples(offset)).select(stored.columns)
    )


def _merge_recordings(
    stored: DataFrame, stream: StreamedSamples, lineage: Lineage
) -> DataFrame:
    offset = lineage.inputs.arrivals
    activity_ids = KeySet(stream.activities(offset))
    entries = lineage.of(activity_ids)
    join_key = struct(*SAMPLE_KEY)
    default_paths = select_entries_by_kind(entries, "origin").select(
        "activity_id", col("path").alias("usual_path")
    )
    sample_paths = (
        select_entries_by_kind(entries, "sample")
        .groupBy(join_key.alias("key"))
        .agg(F.max("path").alias("own_path"))
    )
    existing_samples = (
        activity_ids.select(stored)
        .join(default_paths, "activity_id", "left")
        .join(sample_paths, join_key == col("key"), "left")
        .select(*stored.columns, coalesce("own_path", "usual_path").alias("path"))
    )
    merged = stream.candidates(offset).unionByName(
        existing_samples, allowMissingColumns=True
    )
    deduplicated = keep_last(
        merged, ["year", "month", *SAMPLE_KEY], ["path", "arrival"]
    )
    return activity_ids.reject(stored).union(deduplicated.select(stored.columns))
