"""Incrementally compact many small raw files into raw tables that Spark can read efficiently."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from stridelake.filesystem import glob, touch
from stridelake.functions.json_values import as_integer, value_digest
from stridelake.functions.numbers import integer_divide
from stridelake.functions.paths import account_day, day_from_path, id_from_path
from stridelake.functions.times import year_month
from stridelake.lake import Lake
from stridelake.operators.dedup import keep_last
from stridelake.operators.json_rows import explode_json_arrays
from stridelake.operators.shape import union_relaxed
from stridelake.plans.validation import record_id
from stridelake.schemas import (
    ACCOUNT_DAY_KEY,
    CATEGORIES,
    ID_JSON_SCHEMA,
    INT,
    LONG,
    RAW_KEY,
    RECORDINGS,
    STRING,
    struct_of,
)
from stridelake.scratch import ScratchDirectory
from stridelake.sources.partitioned import MonthTable, Partition
from stridelake.sources.records import RECORD_ADDRESS_COLUMNS, DayPartitions
from stridelake.sources.tree import (
    LISTING_SCHEMA,
    FileTree,
    get_changed_files,
    has_raw_files,
    select_raw_files,
)

logger = logging.getLogger(__name__)

_MANIFEST_SCHEMA = StructType(
    [*LISTING_SCHEMA, *struct_of(file_digest=STRING, year=INT, month=INT)]
)


class RawLayer:
    """Reconciles one category's raw table with the current state of its file tree.

    The table holds ingested records and records copied from files, flagged ``from_tree``. A
    manifest tracks each file's size, modification time and digest at the time it was copied. A
    copy is valid while its file is unchanged, or permanently once an ingest has claimed it. Files
    with a new modification time but the same size, e.g. after a storage migration, are compared by
    digest. The tree is listed only once.

    Set ``whole`` when all pending files will be read, as in a rebuild or compaction.
    """

    def __init__(
        self, lake: Lake, category: str, scratch: ScratchDirectory, whole: bool = False
    ):
        self._category, self._scratch = category, scratch
        self._manifest = _manifest(lake, category)
        self._compactions = self._manifest.note().get("compactions", 0)
        self.table = lake.raw(category)
        self.has_files = has_raw_files(lake.spark, lake.file_root)
        self._has_copies = bool(self._compactions or self._unsettled_landings())
        self._tree = FileTree(lake.file_root, scratch, single_pass=True)
        self._files = self._tree.category(category, whole and not self._has_copies)
        self.listing = self._files.listing
        # Files that differ from the manifest; ``is_changed`` flags content changes.
        self._touched = self._compare() if self.has_files or self._has_copies else None

    def days_of(self, files: DataFrame) -> set[Partition]:
        """Return the raw table partitions that the ``path`` values map to."""
        return self.table.days_of(files.withColumns(account_day(col("path"))))

    def pending_files(self, among: DataFrame | None = None) -> DataFrame:
        """Read the files that have no valid copy, optionally limited to the paths in ``among``.

        Every action rereads the files, so materialize any derived results.
        """
        if self._touched is None:
            files = self._tree.open([])
        elif among is None and not self._has_copies:
            files = self._files
        else:
            files = self._tree.open_rows(self._pending(among))
        return select_raw_files(files.contents(), self._category)

    def valid_records(self, days: DayPartitions = None) -> DataFrame:
        """Return the table's ingested and claimed records, plus copies from unchanged files."""
        if (stale := self._stale(days)) is not None:
            # Materialize because excluding records scans their addresses several times.
            stale = self._scratch.materialize(stale.select(RECORD_ADDRESS_COLUMNS))
        return self.table.read(days, without=stale)

    def not_hidden(self, records: DataFrame, days: DayPartitions = None) -> DataFrame:
        """Drop file records whose account, day and id match an ingested or claimed record."""
        if self._touched is None:
            return records
        owned = self.table.holdings(days).where("is_owned").dropna(subset="activity_id")
        # A struct join key is null-safe, so imported files with no day in their path also match.
        join_key = struct(*RAW_KEY)
        return records.join(
            owned.select(join_key.alias("owned")), join_key == col("owned"), "left_anti"
        )

    def activities_in(self, files: DataFrame) -> DataFrame:
        """Return the ``activity_id`` of each current or previously copied record in ``files``."""
        if self._category == RECORDINGS:
            return files.select(id_from_path(col("path")).alias("activity_id"))
        copied_keys = self.table.keys(self.days_of(files)).join(
            files, "path", "left_semi"
        )
        pending_keys = file_keys(self.pending_files(files), self._category)
        return copied_keys.select("activity_id").union(
            pending_keys.select("activity_id")
        )

    def compact(self) -> int:
        """Replace stale copies with the pending files' records and return the number copied."""
        if self._touched is None:
            return 0
        copied_count = 0
        manifest_updates = self._touched.where(~col("is_changed"))
        if days := self.days_of(self._touched.where("is_changed")):
            files = self.pending_files().withColumn("file_digest", sha2("content", 256))
            files = self._scratch.materialize(files)
            records = self.not_hidden(file_records(files, self._category), days)
            touch(self._scratch.spark, f"{self._intent()}-{self.table.landings() + 1}")
            copied_count = self.table.land(
                records.withColumn("from_tree", lit(True)), self._stale(days)
            )
            # Force a sort-merge join: paths compress so well that Spark would broadcast a million.
            copied_files = self.listing.hint("merge").join(
                files.select("path", "file_digest"), "path"
            )
            manifest_updates = manifest_updates.select(copied_files.columns).union(
                copied_files
            )

        partition_columns = year_month(day_from_path(col("path")))
        months = self._manifest.partitions_of(
            self._touched.withColumns(partition_columns)
        )
        with self._manifest.swap(months) as staging:
            changed_files = self._touched.hint("merge")
            unchanged = self._manifest.read(months).join(
                changed_files, "path", "left_anti"
            )
            staging.table.append(
                unchanged.union(
                    manifest_updates.withColumns(partition_columns).select(
                        unchanged.columns
                    )
                )
            )
            staging.note["compactions"] = self._compactions + 1
        self._compactions, self._has_copies, self._touched = (
            self._compactions + 1,
            True,
            None,
        )
        return copied_count

    def _intent(self) -> str:
        return f"{self._manifest.path}/_landings/{self._compactions + 1}/landing"

    def _unsettled_landings(self) -> list[int]:
        """Return the landing ids of compactions interrupted before the manifest was written."""
        markers = glob(self._scratch.spark, f"{self._intent()}-*")
        landing_ids = [int(marker.rpartition("-")[2]) for marker in markers]
        return [
            landing_id
            for landing_id in landing_ids
            if landing_id <= self.table.landings()
        ]

    def _compare(self) -> DataFrame | None:
        digest = col("file_digest")
        is_changed = {"is_changed": col("file_digest").isNull()}
        if not self._has_copies:
            untracked = self.listing.withColumn("file_digest", lit(None).cast(STRING))
            return untracked.withColumns(is_changed)

        copied_files = self._manifest.read().drop("year", "month")
        for landing_id in self._unsettled_landings():
            uncommitted_paths = (
                self.table.changes(landing_id - 1, landing_id).select("path").distinct()
            )
            untracked = uncommitted_paths.withColumn("size", lit(-1))
            copied_files = union_relaxed(
                [copied_files.join(uncommitted_paths, "path", "left_anti"), untracked]
            )
        digest_if_same_size = when(
            col("size") == col("earlier.size"), col("earlier.file_digest")
        )
        listing_diff = get_changed_files(self.listing, copied_files).withColumn(
            "file_digest", digest_if_same_size
        )
        changed_files, changed_count, unverified_count = self._scratch.measure(
            listing_diff.drop("earlier"), F.count("*"), F.count(digest)
        )
        if unverified_count:
            contents = self._tree.open_rows(
                changed_files.where(digest.isNotNull())
            ).contents()
            current_digests = contents.select(
                "path", sha2("content", 256).alias("now")
            ).hint("merge")
            digest_if_unchanged = when(digest == col("now"), digest)
            compared = changed_files.join(current_digests, "path", "left").withColumn(
                "file_digest", digest_if_unchanged
            )
            changed_files = self._scratch.materialize(compared.drop("now"))
        return changed_files.withColumns(is_changed) if changed_count else None

    def _pending(self, among: DataFrame | None) -> DataFrame:
        pending = self._touched.where(col("is_changed") & col("size").isNotNull())
        return (
            pending
            if among is None
            else pending.join(among.select("path"), "path", "left_semi")
        )

    def _stale(self, days: DayPartitions) -> DataFrame | None:
        """Return unclaimed records copied from files that have since been modified or deleted."""
        if self._touched is None or not self._has_copies:
            return None
        unclaimed = self.table.holdings(days).where(~col("is_owned"))
        return unclaimed.join(
            self._touched.where("is_changed").hint("merge"), "path", "left_semi"
        )


def file_records(files: DataFrame, category: str) -> DataFrame:
    """Extract one record per JSON array element, or one per recording file.

    No records are dropped. A record without an id has a null ``activity_id``.
    """
    if category == RECORDINGS:
        return files.withColumns(
            {
                "position": lit(0),
                "activity_id": id_from_path(col("path")),
                "digest": sha2("content", 256),
            }
        )
    record = col("record")
    return explode_json_arrays(files).withColumns(
        {
            "activity_id": record_id(record),
            "digest": value_digest(record),
            "payload": to_json(record),
        }
    )


def file_keys(files: DataFrame, category: str) -> DataFrame:
    """Extract only each record's account, day and id, which is much cheaper than a full parse."""
    if category == RECORDINGS:
        return file_records(files, category).select(*RAW_KEY)
    records = explode_json_arrays(files, ID_JSON_SCHEMA)
    return records.select(
        *ACCOUNT_DAY_KEY, as_integer(col("record.activityId")).alias("activity_id")
    )


def store_files(lake: Lake, category: str, files: DataFrame) -> int:
    """Import files from outside the tree into their raw table and return the record count."""
    count = lake.raw(category).land(file_records(files, category))
    logger.info("%s: %d records taken over from files", category, count)
    return count


def compact(lake: Lake, categories: Sequence[str] = CATEGORIES) -> dict[str, int]:
    """Sync the raw tables with the file tree and return the copied record count per category.

    Only new and modified files are read and copied. Ingested records, claimed records and source
    files are preserved. The manifest is written last, so a rerun completes an interrupted run.
    """
    counts = {}
    for category in categories:
        with lake.scratch("compact") as scratch:
            counts[category] = RawLayer(lake, category, scratch, whole=True).compact()
        logger.info("%s: %d records copied from files", category, counts[category])
    return counts


def last_compaction(lake: Lake, category: str) -> int:
    """Return the id of the latest landing written by a compaction, or 0 if there is none."""
    markers = glob(
        lake.spark, f"{_manifest(lake, category).path}/_landings/*/landing-*"
    )
    landing_ids = (int(marker.rpartition("-")[2]) for marker in markers)
    last_landing = lake.raw(category).landings()
    return max(
        (landing_id for landing_id in landing_ids if landing_id <= last_landing),
        default=0,
    )


def vacuum(lake: Lake, max_dead_share: float = 0.2) -> dict[str, int]:
    """Rewrite raw day partitions that have accumulated superseded records or small files.

    Also compacts fragmented ledger months. Returns the number of raw partitions rewritten per
    category.
    """
    for category in CATEGORIES:
        logger.info(
            "%s: %d months of the ledger folded",
            category,
            lake.raw(category).fold_ledger(),
        )
    return {
        category: lake.raw(category).vacuum(max_dead_share).count()
        for category in CATEGORIES
    }


def upgrade(lake: Lake) -> dict[str, int]:
    """Migrate raw tables that predate numbered landings and return the migrated record counts.

    Record contents are unchanged. The manifest is migrated too, because recopying the files would
    restore records that ingests have dropped. It goes first so that no job sees copies without it.
    """
    counts = dict.fromkeys(CATEGORIES, 0)
    for category in CATEGORIES:
        table = lake.raw(category)
        manifest = _manifest(lake, category)
        if table.needs_upgrade():
            if not manifest.note():
                _upgrade_manifest(manifest)
            counts[category] = table.number_records()
    return counts


def current_records(lake: Lake, category: str) -> DataFrame:
    """Return the last stored record for each account, day and id in a raw table."""
    with_id = lake.raw(category).read().where(col("activity_id").isNotNull())
    return keep_last(with_id, RAW_KEY, ["position"])


def raw_inventory(
    lake: Lake, categories: Sequence[str] = CATEGORIES, days: DayPartitions = None
) -> DataFrame:
    """List every raw table record with its ``category``, without reading payloads."""
    return union_relaxed(
        lake.raw(category)
        .keys(days)
        .select(
            lit(category).alias("category"),
            *RAW_KEY,
            "path",
            "position",
            "seq",
            "digest",
        )
        for category in categories
    )


def stored_keys(lake: Lake, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Return each stored category, account, day and id with the ``digest`` of its last record."""
    return (
        raw_inventory(lake, categories)
        .where(col("activity_id").isNotNull())
        .groupBy("category", *RAW_KEY)
        .agg(max_by("digest", "position").alias("digest"))
    )


def daily_record_counts(lake: Lake) -> DataFrame:
    """Count records, source files, accounts and records without an id, per category and day."""
    per_file = (
        raw_inventory(lake)
        .groupBy("category", "day", "account_id", "path")
        .agg(F.count("*").alias("records"), F.count("activity_id").alias("with_id"))
    )
    return per_file.groupBy("category", "day").agg(
        F.sum("records").alias("record_count"),
        F.count("*").alias("file_count"),
        count_distinct("account_id").alias("account_count"),
        F.sum(col("records") - col("with_id")).alias("records_without_id"),
    )


def _manifest(lake: Lake, category: str) -> MonthTable:
    return MonthTable(lake.spark, f"{lake.root}/manifests/{category}", _MANIFEST_SCHEMA)


def _upgrade_manifest(manifest: MonthTable) -> None:
    """Migrate a legacy manifest, which has no digests and stores timestamps in nanoseconds."""
    legacy_manifest = replace(
        manifest, schema=StructType([*_MANIFEST_SCHEMA, *struct_of(modified_ns=LONG)])
    )
    modified_ms = coalesce("modified_ms", integer_divide(col("modified_ns"), 1_000_000))
    with manifest.swap(manifest.partitions()) as staging:
        staging.table.append(
            legacy_manifest.read().withColumn("modified_ms", modified_ms)
        )
        staging.note["compactions"] = 1
