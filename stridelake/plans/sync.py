"""Recurring job that ingests new service log rows and incrementally updates the typed tables.

The job tracks the processed row numbers of each log and detects new rows from that column alone.
All later steps are incremental: landings read only the affected days, typed tables consume the
landings' change feeds, and missing payload counts are stored per day and recomputed only for days
in those feeds. Progress is checkpointed last, so the run after a failure reprocesses the same rows.

Summaries, documents and recordings share no tables, so they are landed and built concurrently.
"""

import logging
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from stridelake.filesystem import find_last_sequence_number, publish_json, read_json
from stridelake.lake import Lake
from stridelake.operators.masks import (
    to_bitmasks,
    merge_masks,
    explode_masks,
    subtract_masks,
)
from stridelake.operators.membership import KeySet
from stridelake.operators.shape import union_relaxed
from stridelake.plans.building import TableBuilder
from stridelake.plans.compaction import RawLayer, raw_inventory
from stridelake.plans.handover import all_rows
from stridelake.plans.ingest import land_details, land_recordings, land_summaries
from stridelake.plans.rebuild import replace_table, update_table
from stridelake.plans.validation import filter_accepted, validate_feed, filter_rejected
from stridelake.schemas import (
    CATEGORIES,
    DATE,
    DETAILS,
    LONG,
    RAW_KEY,
    RECORDINGS,
    SOURCE_CATEGORY_BY_TABLE,
    SUMMARIES,
    STRING,
    struct_of,
)
from stridelake.scratch import ScratchDirectory, run_concurrently
from stridelake.session import session_defaults
from stridelake.sources.datasets import ServiceLogs
from stridelake.sources.runs import RunLog

logger = logging.getLogger(__name__)

_ROW_NUMBER_COLUMNS = {
    "feed": "seq",
    "responses": "response_id",
    "downloads": "download_id",
}
_SEEN_SCHEMA = struct_of(log=STRING, block=LONG, bits=LONG)
_LISTED_SCHEMA = struct_of(account_id=LONG, day=DATE, activity_id=LONG, seq=LONG)
# Late rows create many small files. At a 4 MB open cost, the few large files would share one task.
_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


@dataclass(frozen=True)
class SyncReport:
    """Counts of a run's new and rejected feed rows, and of summaries still missing a payload."""

    run: int
    new_rows: int
    new_rejects: int
    pending_details: int
    pending_recordings: int


@dataclass(frozen=True)
class _Progress:
    """Checkpoint. ``pending`` counts missing documents and recordings by day as of ``landings``."""

    run: int = 0
    landings: dict[str, int] = field(default_factory=dict)
    pending: dict[str, list[int]] = field(default_factory=dict)


@dataclass(frozen=True)
class _SyncBatch:
    """The valid new ``listings`` and, in ``asking``, the listed keys that need a payload lookup."""

    listings: DataFrame
    asking: DataFrame
    n_rows: int
    n_rejects: int
    n_asking: int


def sync(lake: Lake, logs: ServiceLogs) -> SyncReport:
    """Process only new log rows, producing the same state as a full ingest and rebuild.

    The first run is the backfill. A late-arriving recording or newer document is landed even if
    its activity is not listed again.
    """
    spark = lake.spark
    checkpoint_dir = f"{lake.root}/sync"

    def get_progress_path(run: int) -> str:
        return f"{checkpoint_dir}/progress-{run}.json"

    last_run = find_last_sequence_number(spark, get_progress_path)
    progress = (
        _Progress(**read_json(spark, get_progress_path(last_run)))
        if last_run
        else _Progress()
    )
    seen_log = RunLog(
        spark,
        f"{checkpoint_dir}/seen",
        _SEEN_SCHEMA,
        merge_masks,
        _SEEN_SCHEMA.names[:2],
    )
    run_label = f"sync_{last_run + 1}"
    with lake.scratch("sync") as scratch, session_defaults(spark, _SCAN_SETTINGS):
        layers = {
            category: RawLayer(lake, category, scratch, whole=True)
            for category in CATEGORIES
        }
        for layer in layers.values():
            layer.compact()
        unseen_masks = scratch.materialize(
            subtract_masks(_build_log_masks(logs), seen_log.read(last_run))
        )
        new_logs = _filter_logs_by_masks(logs, unseen_masks) if last_run else logs
        batch = _prepare_sync_batch(lake, new_logs, scratch, run_label)

        def sync_table(table_name: str, category: str) -> None:
            _land_sync_batch(lake, category, logs, batch, scratch, run_label)
            builder = TableBuilder(lake, table_name, scratch, layers[category])
            (update_table if builder.lineage.runs else replace_table)(
                builder, run_label
            )

        run_concurrently(
            spark,
            [
                partial(sync_table, *source)
                for source in SOURCE_CATEGORY_BY_TABLE.items()
            ],
        )
        progress = _update_progress(lake, progress)
        seen_log.write(progress.run, unseen_masks)
        publish_json(spark, get_progress_path(progress.run), asdict(progress))
    pending_totals = map(sum, zip((0, 0), *progress.pending.values()))
    report = SyncReport(progress.run, batch.n_rows, batch.n_rejects, *pending_totals)
    logger.info("%s", report)
    return report


def _build_log_masks(logs: ServiceLogs) -> DataFrame:
    return union_relaxed(
        to_bitmasks(getattr(logs, log), id_column).withColumn("log", lit(log))
        for log, id_column in _ROW_NUMBER_COLUMNS.items()
    )


def _filter_logs_by_masks(logs: ServiceLogs, masks: DataFrame) -> ServiceLogs:
    filtered_logs = {
        log: KeySet(explode_masks(masks.where(col("log") == log), id_column)).select(
            getattr(logs, log)
        )
        for log, id_column in _ROW_NUMBER_COLUMNS.items()
    }
    return ServiceLogs(**filtered_logs)


def _prepare_sync_batch(
    lake: Lake, new_logs: ServiceLogs, scratch: ScratchDirectory, run_label: str
) -> _SyncBatch:
    """Validate and record the new feed rows, and find all keys affected by any new log row."""
    # Rebalance: new rows are concentrated in a few log files, and parsing outweighs the shuffle.
    feed = new_logs.feed.hint("rebalance", "seq")
    validated, n_rows = scratch.measure(validate_feed(feed).drop("record"), count("*"))
    n_rejects = lake.quarantine("listings", filter_rejected(validated), run_label)
    listings = filter_accepted(validated)
    listed_table = lake.versioned(
        f"{lake.root}/sync/listed", _LISTED_SCHEMA, RAW_KEY[::-1], order=["seq"]
    )
    has_history = bool(listed_table.stored.partitions())
    if n_rows > n_rejects:
        listed_table.write(listings)

    # In a backfill every listed key is new, so there is nothing to filter.
    key_filter = all_rows
    if has_history:
        sources = listings, new_logs.responses, new_logs.downloads
        activity_ids = scratch.materialize(
            union_relaxed(df.select("activity_id") for df in sources)
        )
        key_filter = KeySet(activity_ids).select
    affected_keys, n_affected = scratch.measure(
        listed_table.read(among=key_filter), count("*")
    )
    return _SyncBatch(listings, affected_keys, n_rows, n_rejects, n_affected)


def _land_sync_batch(
    lake: Lake,
    category: str,
    logs: ServiceLogs,
    batch: _SyncBatch,
    scratch: ScratchDirectory,
    run_label: str,
) -> None:
    if category == SUMMARIES and batch.n_rows > batch.n_rejects:
        latest = batch.listings.join(batch.asking, _LISTED_SCHEMA.names, "left_semi")
        land_summaries(lake, scratch.materialize(latest))
    elif category == DETAILS and batch.n_asking:
        land_details(lake, batch.asking, logs.responses, run_label)
    elif category == RECORDINGS and batch.n_asking:
        land_recordings(lake, batch.asking, logs.downloads, run_label)


def _update_progress(lake: Lake, progress: _Progress) -> _Progress:
    """Recompute missing payload counts for the days changed by any job since the last run."""
    tables = {category: lake.raw(category) for category in CATEGORIES}
    summary_table, days, pending = tables[SUMMARIES].stored, None, {}
    if progress.run:
        changes = union_relaxed(
            tables[c].changes(after) for c, after in progress.landings.items()
        )
        days = {partition[:3] for partition in summary_table.partitions_of(changes)}
        changed_days = {day[-1] for day in days}
        pending = {
            day: counts
            for day, counts in progress.pending.items()
            if day not in changed_days
        }

    category_flags = [
        bool_or(col("category") == name).alias(name) for name in CATEGORIES
    ]
    keys = raw_inventory(lake, days=days).groupBy(RAW_KEY).agg(*category_flags)
    listed_keys = keys.where(col(SUMMARIES) & col("activity_id").isNotNull())
    missing_counts = [count_if(~col(category)) for category in (DETAILS, RECORDINGS)]
    for day, *counts in (
        listed_keys.groupBy(summary_table.folder_names()[2])
        .agg(*missing_counts)
        .collect()
    ):
        pending[day] = counts
    landings = {category: table.landings() for category, table in tables.items()}
    return _Progress(progress.run + 1, landings, pending)
