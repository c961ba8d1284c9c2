"""Build the typed tables from a lake's raw data, or from an explicit list of raw files.

A lake's raw data consists of the current file tree, landed and claimed records, and streamed
records. Files unchanged since compaction are read from their raw table, which is faster. Raw data
is never modified, and a failed job leaves its table unchanged.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from stridelake.functions.numbers import total
from stridelake.functions.paths import account_from_path
from stridelake.lake import Lake
from stridelake.operators.membership import KeySet
from stridelake.operators.shape import empty_frame, report_frame, union_relaxed
from stridelake.plans import transforms
from stridelake.plans.building import TableBuilder, RowsWithLineage, parse_raw_files
from stridelake.plans.compaction import RawLayer
from stridelake.plans.lineage import to_lineage_entries, select_entries_by_kind
from stridelake.schemas import (
    INT,
    LONG,
    RECORDINGS,
    SOURCE_CATEGORY_BY_TABLE,
    SUMMARIES,
    STRING,
    struct_of,
)
from stridelake.scratch import ScratchDirectory
from stridelake.sources.recordings import get_invalid_files, decode_recordings
from stridelake.sources.tree import FileTree, get_changed_files, select_raw_files

logger = logging.getLogger(__name__)

_MONTH_COLUMNS = ["year", "month"]
_CHANGE_COUNT_COLUMNS = ["rows_added", "rows_removed", "rows_changed"]
_MONTH_CHANGES_SCHEMA = struct_of(
    year=INT, month=INT, **dict.fromkeys(_CHANGE_COUNT_COLUMNS, LONG)
)


@dataclass(frozen=True)
class BuildResult:
    """The rows of an unsaved typed table, plus the skipped files if built from recordings."""

    rows: DataFrame
    skipped: DataFrame | None = None


def rebuild(
    lake: Lake, tables: Sequence[str] = tuple(SOURCE_CATEGORY_BY_TABLE)
) -> dict[str, int]:
    """Fully rebuild typed tables, stopping at the first error, and return their row counts."""
    if unknown := set(tables) - set(SOURCE_CATEGORY_BY_TABLE):
        raise ValueError(
            f"unknown tables {sorted(unknown)}; choose from {list(SOURCE_CATEGORY_BY_TABLE)}"
        )
    row_counts = {}
    for table_name in tables:
        with lake.scratch(table_name) as scratch:
            raw_layer = RawLayer(
                lake, SOURCE_CATEGORY_BY_TABLE[table_name], scratch, whole=True
            )
            row_counts[table_name] = replace_table(
                TableBuilder(lake, table_name, scratch, raw_layer), "rebuild"
            )
        logger.info("%s: %d rows written", table_name, row_counts[table_name])
    return row_counts


def replace_table(builder: TableBuilder, run: str) -> int:
    """Replace the entire table and its lineage through a staged swap, and return the row count."""
    table, (rows, entries, months) = builder.table, builder.build(run)
    with table.swap(table.partitions()) as staging:
        row_count = staging.table.append(rows)
        months = staging.table.read() if months is None else months
        entries += [
            _month_entries(months),
            to_lineage_entries("file", builder.layer.listing),
        ]
        staging.note.update(builder.lineage.extend(entries, builder.inputs, anew=True))
    return row_count


def refresh(lake: Lake, table_name: str) -> DataFrame:
    """Incrementally refresh a typed table, giving the same result as a full rebuild.

    Returns, for each month in the old or new table, the counts of added, removed, changed and
    current rows, and whether the month was ``rewritten``.
    """
    with lake.scratch(table_name) as scratch:
        builder = TableBuilder(lake, table_name, scratch)
        lineage = builder.lineage
        changes = update_table(
            builder, f"refresh_{lineage.generation}_{lineage.runs + 1}"
        )
    row_counts = (
        lake.typed(table_name)
        .read()
        .groupBy(_MONTH_COLUMNS)
        .agg(F.count("*").alias("row_count"))
    )
    aggregates = [
        total(column).alias(column) for column in (*_CHANGE_COUNT_COLUMNS, "row_count")
    ]
    month_stats = (
        union_relaxed([changes, row_counts]).groupBy(_MONTH_COLUMNS).agg(*aggregates)
    )
    month_stats = month_stats.withColumn(
        "rewritten", sum(map(col, _CHANGE_COUNT_COLUMNS)) > 0
    )
    return report_frame(lake.spark, month_stats.collect(), month_stats.schema)


def update_table(builder: TableBuilder, run: str) -> DataFrame:
    """Rebuild the activities affected by file changes, landings or streams since the last run.

    The lineage identifies their months and their other records, which must be deduplicated again.
    Nothing else is parsed or compared. A table without lineage gets a one-time full build. Returns
    the counts of added, removed and changed rows for each month compared.
    """
    scratch = builder.scratch
    lineage = builder.lineage
    table = builder.table
    if not lineage.runs:
        rows, entries, months = builder.build(run)
        entries.append(to_lineage_entries("file", builder.layer.listing))
        updates = RowsWithLineage(scratch.materialize(rows), entries, months)
        return _update_month_partitions(builder, updates, table.read(), None)

    changed_files = _find_changed_files(builder)
    if changed_files is None and builder.inputs == lineage.inputs:
        return empty_frame(scratch.spark, _MONTH_CHANGES_SCHEMA)
    pending = _find_pending_changes(builder, changed_files)
    if changed_files is not None:
        # Materialize to avoid parsing the files again. A change feed alone is cheap to reread.
        pending = scratch.materialize(pending.distinct())
    activity_ids = scratch.materialize(
        pending.where("is_record").select("activity_id").distinct()
    )
    activities = KeySet(activity_ids)
    partition_dir = when(col("kind") == "month", concat_ws("/", *table.folder_names()))
    prior_entries, partition_dirs = scratch.measure(
        lineage.of(activities, without=["origin", "sample"]), collect_set(partition_dir)
    )
    paths = (
        pending.select("path")
        .union(select_entries_by_kind(prior_entries, "record").select("path"))
        .dropna()
    )
    rows, entries, months = builder.build(run, activities.select, paths)
    # Deleted activities also need an entry, to supersede their earlier ones.
    entries.append(to_lineage_entries("record", activity_ids))
    entries += (
        [] if changed_files is None else [to_lineage_entries("file", changed_files)]
    )
    updates = RowsWithLineage(scratch.materialize(rows), entries, months)
    old_rows = activities.select(
        table.read({tuple(name.split("/")) for name in partition_dirs})
    )
    # Materialize the old rows: they are used twice, and finding them scans whole month partitions.
    return _update_month_partitions(
        builder,
        updates,
        scratch.materialize(old_rows) if partition_dirs else old_rows,
        activities,
    )


def build_from_files(
    lake: Lake,
    table_name: str,
    paths: Sequence[str] | DataFrame,
    order: Sequence[Column | str] = ("path",),
    scratch: ScratchDirectory | None = None,
) -> BuildResult:
    """Build a typed table from the given files only, deduplicating in favour of later files.

    For long lists, prefer a DataFrame with a ``path`` column. It is ranked by ``order`` and never
    collected into a single process.

    Paths are relative to the lake's file root. A missing or malformed JSON file is an error, while
    a missing or invalid recording is skipped and reported. No source file or stored table is
    modified. The result is valid for the lifetime of ``scratch``, by default until the application
    ends.
    """
    category = SOURCE_CATEGORY_BY_TABLE[table_name]
    scratch = scratch or lake.scratch(table_name)
    if isinstance(paths, DataFrame):
        # These IDs increase across the sorted partitions, which avoids numbering rows in one task.
        file_rank = monotonically_increasing_id().alias("file_rank")
        indexed_paths = scratch.materialize(
            paths.orderBy(*order, "path").select("path", file_rank)
        )
    else:
        indexed_paths = report_frame(
            lake.spark, enumerate(paths), struct_of(file_rank=LONG, path=STRING)
        )
    file_ranks = indexed_paths.groupBy("path").agg(
        F.max("file_rank").alias("file_rank")
    )
    files = FileTree(lake.file_root, scratch).open_rows(indexed_paths, missing_ok=True)
    missing_paths = file_ranks.join(files.listing, "path", "left_anti").select("path")
    records = parse_raw_files(select_raw_files(files.contents(), category), category)
    if category != RECORDINGS:
        count, example_path = missing_paths.agg(F.count("*"), F.min("path")).first()
        if count:
            raise FileNotFoundError(
                f"{count} listed files are missing, such as {example_path}"
            )
        typed = (
            transforms.typed_activities
            if category == SUMMARIES
            else transforms.typed_metrics
        )
        return BuildResult(
            typed(records.join(file_ranks, "path"), order=["file_rank", "position"])
        )

    decoded = scratch.materialize(decode_recordings(records))
    missing_recordings = missing_paths.withColumns(
        {"account_id": account_from_path(col("path")), "reason": lit("missing")}
    )
    skipped = union_relaxed([get_invalid_files(decoded), missing_recordings])
    if count := skipped.count():
        logger.warning("%s: %d listed recordings skipped", table_name, count)
    return BuildResult(
        transforms.typed_fit_records(decoded.join(file_ranks, "path"), "file_rank"),
        skipped,
    )


def _find_changed_files(builder: TableBuilder) -> DataFrame | None:
    """Return the files added, modified or deleted since the last build, or ``None`` if none."""
    if not (builder.inputs.has_files or builder.lineage.inputs.has_files):
        return None
    file_diff = get_changed_files(builder.layer.listing, builder.lineage.files()).drop(
        "earlier"
    )
    changed_files, count = builder.scratch.measure(file_diff, F.count("*"))
    return changed_files if count else None


def _find_pending_changes(
    builder: TableBuilder, changed_files: DataFrame | None
) -> DataFrame:
    """Return each ``path`` to reprocess and, where ``is_record``, an ``activity_id`` to rebuild."""
    previous = builder.lineage.inputs
    current = builder.inputs
    landed = builder.layer.table.changes(previous.landings, current.landings)
    records = [landed.select("activity_id", "path")]
    if current.arrivals > previous.arrivals:
        records.append(builder.stream.activities(previous.arrivals))
    if changed_files is not None:
        records.append(
            builder.lineage.activities_in(KeySet(changed_files.select("path")))
        )
        records.append(builder.layer.activities_in(changed_files))
    record_dfs = [df.withColumn("is_record", lit(True)) for df in records]
    return union_relaxed(
        record_dfs
        if changed_files is None
        else [*record_dfs, changed_files.select("path")]
    )


def _update_month_partitions(
    builder: TableBuilder,
    updates: RowsWithLineage,
    old_rows: DataFrame,
    activities: KeySet | None,
) -> DataFrame:
    """Replace ``old_rows`` with ``updates`` for the given ``activities``, or for all if ``None``.

    Insert-only month partitions are appended to. Any other changed partition is overwritten.
    """
    table = builder.table
    row_key = struct(*_MONTH_COLUMNS, *table.sort_by)
    change_counts = _count_changes_by_month(old_rows, updates.rows, row_key)
    month_stats = change_counts.select(
        struct(*table.folder_names()).alias("folder"), "*"
    ).collect()
    to_overwrite = {
        tuple(row.folder) for row in month_stats if row.rows_removed or row.rows_changed
    }
    to_append = {
        tuple(row.folder) for row in month_stats if row.rows_added
    } - to_overwrite

    rows = updates.rows.where(table.belongs_in(to_overwrite | to_append))
    if to_append:
        existing_keys = old_rows.where(table.belongs_in(to_append)).select(
            row_key.alias("held")
        )
        rows = rows.join(existing_keys, row_key == col("held"), "left_anti")
    with table.swap(to_overwrite) as staging:
        if to_overwrite or to_append:
            staging.table.append(rows)
        if to_overwrite and activities:
            staging.table.carry_over(activities.reject(table.read(to_overwrite)))
        entries = [
            *updates.entries,
            _month_entries(updates.rows if updates.months is None else updates.months),
        ]
        staging.note.update(
            builder.lineage.extend(entries, builder.inputs, anew=not activities)
        )
    logger.info(
        "%s: %d months replaced, %d extended",
        table.path,
        len(to_overwrite),
        len(to_append),
    )
    return report_frame(
        table.spark, (row[1:] for row in month_stats), _MONTH_CHANGES_SCHEMA
    )


def _count_changes_by_month(
    old_rows: DataFrame, new_rows: DataFrame, row_key: Column
) -> DataFrame:
    joined = old_rows.select(row_key.alias("place"), struct("*").alias("old")).join(
        new_rows.select(row_key.alias("place"), struct("*").alias("new")),
        "place",
        "full",
    )
    return joined.groupBy("place.year", "place.month").agg(
        count_if(col("old").isNull()).alias("rows_added"),
        count_if(col("new").isNull()).alias("rows_removed"),
        count_if(col("old") != col("new")).alias("rows_changed"),
    )


def _month_entries(rows: DataFrame) -> DataFrame:
    return to_lineage_entries(
        "month", rows.select("activity_id", *_MONTH_COLUMNS).distinct()
    )
