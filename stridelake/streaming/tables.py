"""Update raw and sample tables incrementally as data arrives, without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stridelake import schemas
from stridelake.functions.paths import FILE_EXTENSIONS
from stridelake.lake import Lake
from stridelake.operators.dedup import keep_last
from stridelake.plans.compaction import compact, file_records
from stridelake.plans.handover import StreamedSamples
from stridelake.plans.merging import merge_records
from stridelake.plans.transforms import chart_samples, parse_payloads
from stridelake.plans.validation import (
    filter_accepted,
    validate_feed,
    validate_responses,
    filter_rejected,
)
from stridelake.sources.recordings import (
    get_invalid_files,
    decode_recordings,
    decoded_samples,
)
from stridelake.streaming.job import StreamJob


class SummaryUpsertJob(StreamJob):
    """Upsert a feed into raw summaries, keeping the highest ``seq`` regardless of arrival order."""

    name = "summary_landing"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        compact(lake, [schemas.SUMMARIES])

    def transform(self, feed: DataFrame) -> DataFrame:
        return validate_feed(feed).drop("record")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self.lake.scratch(self.name) as scratch:
            validated = scratch.materialize(batch)
            self.lake.quarantine(
                "listings", filter_rejected(validated), f"{self.name}_{batch_id}"
            )
            listings = filter_accepted(validated)
            merge_records(
                self.lake,
                schemas.SUMMARIES,
                listings,
                redelivered=True,
                by_version=True,
            )

    def result(self) -> DataFrame:
        return self.lake.raw(schemas.SUMMARIES).read()


class LiveFitRecords(StreamJob):
    """Decode incoming recordings into a table that always matches a full rebuild from them.

    Micro-batches are append-only. Each sample stores its source file path, so precedence is
    preserved when a file arrives late. SQL queries on the lake see the samples in ``fit_records``.
    """

    name = "fit_records"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.table = lake.streamed(self.name)

    def transform(self, files: DataFrame) -> DataFrame:
        archives = files.where(
            col("path").endswith(FILE_EXTENSIONS[schemas.RECORDINGS])
        )
        return decode_recordings(file_records(archives, schemas.RECORDINGS))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self.lake.scratch(self.name) as scratch:
            decoded = scratch.materialize(batch)
            self.lake.quarantine(
                "recordings", get_invalid_files(decoded), f"{self.name}_{batch_id}"
            )
            StreamedSamples(self.lake, self.name).add(decoded_samples(decoded))

    def result(self) -> DataFrame:
        return self.table.read().drop("path", "arrival")


class LiveActivityMetrics(StreamJob):
    """Maintain only the samples from each activity's latest valid detail document.

    Micro-batches are append-only: they write response IDs first, which supersedes the samples of
    older responses, then their samples. SQL queries on the lake see these in ``activity_metrics``.
    """

    name = "activity_metrics"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.table = lake.streamed(self.name)

    def transform(self, responses: DataFrame) -> DataFrame:
        return validate_responses(responses)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self.lake.scratch(self.name) as scratch:
            validated = scratch.materialize(batch)
            self.lake.quarantine(
                "responses", filter_rejected(validated), f"{self.name}_{batch_id}"
            )
            latest = keep_last(
                filter_accepted(validated), ["activity_id"], ["response_id"]
            )
            documents = scratch.materialize(
                parse_payloads(latest, schemas.DETAIL_JSON_SCHEMA)
            )
            responses = documents.select("activity_id", "response_id")
            samples = chart_samples(documents, ["response_id"])
            StreamedSamples(self.lake, self.name).add(
                samples, responses, last_by=["sample_no"]
            )

    def result(self) -> DataFrame:
        return self.table.read().drop("response_id", "arrival")

    def current_responses(self) -> DataFrame:
        """Return the current ``response_id`` for each activity, even if it has no samples."""
        return self.table.in_force.read().drop("arrival")
