"""Build typed table rows and their lineage, for all activities or a subset."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, explode

from stridelake import schemas
from stridelake.functions.times import year_month
from stridelake.lake import Lake
from stridelake.operators.membership import KeySet
from stridelake.plans import transforms
from stridelake.plans.compaction import RawLayer, file_records
from stridelake.plans.handover import Filter, StreamedSamples, all_rows
from stridelake.plans.lineage import InputOffsets, Lineage, to_lineage_entries
from stridelake.schemas import DETAILS, RECORDINGS, SOURCE_CATEGORY_BY_TABLE, SUMMARIES
from stridelake.scratch import ScratchDirectory
from stridelake.sources.recordings import (
    get_invalid_files,
    decode_recordings,
    decoded_samples,
    sample_days,
)

_JSON_SCHEMAS = {
    SUMMARIES: schemas.SUMMARY_JSON_SCHEMA,
    DETAILS: schemas.DETAIL_JSON_SCHEMA,
}


class RowsWithLineage(NamedTuple):
    """Typed rows and their lineage entries.

    For sample tables, ``months`` holds each activity's month partitions, avoiding an extra scan.
    """

    rows: DataFrame
    entries: list[DataFrame]
    months: DataFrame | None = None


class TableBuilder:
    """Builds a typed table from a snapshot of its inputs: the file tree, raw table and stream.

    Pass the category's existing ``raw_layer`` to avoid listing the files again.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        scratch: ScratchDirectory,
        raw_layer: RawLayer | None = None,
    ):
        self._lake = lake
        self.scratch = scratch
        self.category = SOURCE_CATEGORY_BY_TABLE[name]
        self.table = lake.typed(name)
        self.lineage = Lineage(lake, name)
        self.layer = raw_layer or RawLayer(lake, self.category, scratch)
        self.stream = StreamedSamples(lake, name)
        last_landing = self.layer.table.landings()
        self.inputs = InputOffsets(
            last_landing, self.stream.arrivals, self.layer.has_files
        )

    def build(
        self,
        run: str,
        activity_filter: Filter = all_rows,
        paths: DataFrame | None = None,
    ) -> RowsWithLineage:
        """Build the rows and lineage for the activities selected by ``activity_filter``.

        If given, ``paths`` must cover every record of those activities. Skipped input is
        quarantined under the name ``run``.
        """
        raw_layer, category = self.layer, self.category
        days = None if paths is None else raw_layer.days_of(paths)
        records = activity_filter(
            parse_raw_files(raw_layer.pending_files(paths), category)
        )
        if self.inputs.landings:
            stored = _parse_stored_payloads(
                activity_filter(raw_layer.valid_records(days)), category
            )
            records = raw_layer.not_hidden(records, days).unionByName(
                stored.select(records.columns)
            )
        if category == SUMMARIES:
            summaries = self.scratch.materialize(transforms.typed_summaries(records))
            return RowsWithLineage(
                transforms.deduplicate_activities(summaries),
                [to_lineage_entries("record", summaries)],
            )
        if category == RECORDINGS:
            return self._device_samples(records, activity_filter, run)
        versions = (
            activity_filter(raw_layer.table.holdings(days))
            .select("activity_id", "version")
            .dropna()
        )
        return self._chart_samples(records, versions, activity_filter, run)

    def _device_samples(
        self, recordings: DataFrame, activity_filter: Filter, run: str
    ) -> RowsWithLineage:
        decoded = decode_recordings(recordings).withColumn("days", sample_days())
        decoded = self.scratch.materialize(decoded)
        self._lake.quarantine("recordings", get_invalid_files(decoded), run)
        samples = decoded_samples(decoded)
        files = decoded.select("activity_id", "path")
        sources = decoded.where(col("reason").isNull()).select(files.columns)
        months = _get_activity_months(decoded)
        tiebreakers = []
        if self.stream.arrivals:
            # The raw layer's current file takes precedence over streamed rows with the same path.
            raw_paths = KeySet(files.select("path"))
            streamed = self.stream.candidates(
                only=lambda df: raw_paths.reject(activity_filter(df))
            )
            samples = samples.unionByName(streamed, allowMissingColumns=True)
            tiebreakers = ["arrival"]
            sources = sources.union(streamed.select(files.columns))
            months = months.union(streamed.select(months.columns))
        origins = sources.groupBy("activity_id").agg(
            F.max("path").alias("path"), F.min("path").alias("first_path")
        )
        multi_path_ids = KeySet(
            origins.where(col("path") != col("first_path")).select("activity_id")
        )
        rows_by_kind = {
            "record": files,
            "origin": origins,
            "sample": multi_path_ids.select(samples),
        }
        entries = [to_lineage_entries(kind, df) for kind, df in rows_by_kind.items()]
        return RowsWithLineage(
            transforms.deduplicate_fit_records(samples, ties=tiebreakers),
            entries,
            months,
        )

    def _chart_samples(
        self, records: DataFrame, versions: DataFrame, activity_filter: Filter, run: str
    ) -> RowsWithLineage:
        resolved = transforms.resolve_documents(records)
        with_days = resolved.withColumn("days", transforms.resolved_days())
        documents = current_documents = self.scratch.materialize(with_days)
        without_id = documents.where(col("activity_id").isNull()).select(
            *transforms.STORED_ORDER
        )
        self._lake.quarantine("documents_without_id", without_id, run)
        self._lake.quarantine(
            "unknown_metric_keys", transforms.count_unknown_keys(documents), run
        )
        streamed = None
        if self.stream.arrivals:
            newer_versions = self.scratch.materialize(
                self.stream.newer_than(versions, only=activity_filter)
            )
            updated_ids = KeySet(newer_versions.select("activity_id"))
            current_documents = updated_ids.reject(documents)
            versions = versions.union(newer_versions)
            streamed = self.stream.candidates(only=updated_ids.select).drop(
                "response_id", "arrival"
            )
        samples = transforms.explode_resolved_samples(current_documents.drop("days"))
        months = _get_activity_months(current_documents)
        if streamed is not None:
            samples = samples.unionByName(streamed, allowMissingColumns=True)
            months = months.union(streamed.select(months.columns))
        entries = [
            to_lineage_entries("record", documents),
            to_lineage_entries("origin", versions),
        ]
        return RowsWithLineage(transforms.deduplicate_metrics(samples), entries, months)


def parse_raw_files(files: DataFrame, category: str) -> DataFrame:
    """Extract records and their ids from raw files, parsing JSON with the category's schema."""
    if category == RECORDINGS:
        return file_records(files, category)
    return transforms.parse_files(files, _JSON_SCHEMAS[category])


def _get_activity_months(records: DataFrame) -> DataFrame:
    """Return the ``activity_id``, year and month for each of a record's sample ``days``.

    Samples are deduplicated by activity and timestamp, so deduplication never empties a month.
    """
    with_id = records.dropna(subset="activity_id")
    days = with_id.select("activity_id", explode("days").alias("day"))
    return days.withColumns(year_month(date_from_unix_date("day"))).drop("day")


def _parse_stored_payloads(stored: DataFrame, category: str) -> DataFrame:
    if category == RECORDINGS:
        return stored
    return transforms.parse_payloads(stored, _JSON_SCHEMAS[category])
