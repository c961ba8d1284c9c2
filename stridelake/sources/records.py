"""Append-only raw tables with merge-on-read deletes.

A *landing* is a numbered commit. It appends new records, plus a tombstone for each record that it
replaces or deletes: a row in the same day partition with the record's address and no payload.
Readers filter out tombstoned records, so a correction costs one record regardless of partition
size. :meth:`RawTable.vacuum` reclaims the space later. Until then the table supports time travel
to any earlier landing.

Two narrow tables are stored alongside the payloads. The *claims ledger* tracks stored records that
an ingest listed but did not need to write. A claim retains a record after its source file is
deleted, and stores the sequence number of the latest log row that confirmed it. The *change feed*
exposes each landing's changes to downstream jobs. Records, tombstones and feed commit atomically.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    input_file_name,
    lit,
    regexp_extract,
    struct,
    when,
)

from stridelake.functions.times import year_month
from stridelake.operators.dedup import keep_last
from stridelake.operators.membership import KeySet
from stridelake.operators.shape import conform_to_schema, empty_frame, report_frame
from stridelake.schemas import DATE, BOOLEAN, INT, LONG, STRING, struct_of
from stridelake.sources.partitioned import (
    WRITE_ID_PATTERN,
    DayTable,
    MonthTable,
    Partition,
)

# A record's address: the composite key that uniquely identifies a stored record.
RECORD_ADDRESS_COLUMNS = ["landing", "path", "position", "activity_id"]
# Identifies a record in the change feed. A replacement record may reuse the same location.
RECORD_LOCATION_COLUMNS = ["account_id", "day", "activity_id", "path", "position"]

_ENTRY_FIELDS = dict(
    account_id=LONG, day=DATE, activity_id=LONG, path=STRING, position=INT, seq=LONG
)
CLAIMS_SCHEMA = struct_of(**_ENTRY_FIELDS, landing=LONG, year=INT, month=INT)
CHANGES_SCHEMA = struct_of(landing=LONG, change=STRING, **_ENTRY_FIELDS)
# Columns set only on tombstones. ``removed_by`` is the ID of the landing that wrote the tombstone.
MARKER_SCHEMA = struct_of(is_marker=BOOLEAN, removed_by=LONG)

DayPartitions = Collection[Partition] | None


@dataclass(frozen=True)
class RawTable:
    """A category's ``stored`` records and tombstones, claims ledger and change feed path."""

    stored: DayTable
    claims: MonthTable
    feed_path: str

    @property
    def path(self) -> str:
        """The root directory of the day partitions."""
        return self.stored.path

    def days_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions for the ``account_id`` and ``day`` values in ``df``."""
        return self.stored.partitions_of(df)

    def landings(self) -> int:
        """Return the latest landing ID, or 0 if nothing has been committed."""
        landing_id = self.stored.note().get("landings", 0)
        if not landing_id and self.stored.partitions():
            raise ValueError(
                f"{self.path} needs an upgrade, or has lost its _swaps folder"
            )
        return landing_id

    def read(
        self,
        days: DayPartitions = None,
        without: DataFrame | None = None,
        as_of: int | None = None,
    ) -> DataFrame:
        """Return live records, excluding the addresses in ``without``. Records are not shuffled.

        ``as_of`` reads an earlier landing, back to the last one before a vacuum purged a record.
        """
        records, excluded = self._split(days, as_of)
        if without is not None:
            excluded = (
                without.select(RECORD_ADDRESS_COLUMNS)
                if excluded is None
                else excluded.union(without.select(RECORD_ADDRESS_COLUMNS))
            )
        return records if excluded is None else KeySet(excluded).reject(records)

    def removed_since(self, landing_id: int, days: DayPartitions = None) -> DataFrame:
        """Return records that were live as of ``landing_id`` and ``removed_by`` a later landing."""
        records, _ = self._split(days, landing_id)
        tombstones = self.stored.read(days).where(col("removed_by") > landing_id)
        address = struct(*RECORD_ADDRESS_COLUMNS)
        removals = tombstones.groupBy(address.alias("address")).agg(
            F.min("removed_by").alias("removed_by")
        )
        removed = KeySet(tombstones.select(RECORD_ADDRESS_COLUMNS)).select(records)
        return removed.join(removals, address == col("address")).drop("address")

    def keys(self, days: DayPartitions = None) -> DataFrame:
        """Return live records without their payload columns."""
        records, deleted = self._split(days)
        keys = records.drop("payload", "content")
        if deleted is None:
            return keys
        join_condition = [
            col(f"own.{name}").eqNullSafe(col(f"gone.{name}"))
            for name in RECORD_ADDRESS_COLUMNS
        ]
        return keys.alias("own").join(
            deleted.hint("merge").alias("gone"), join_condition, "left_anti"
        )

    def holdings(self, days: DayPartitions = None) -> DataFrame:
        """Return :meth:`keys` joined with the claims ledger.

        ``is_owned`` is false for a record that still mirrors its source file. ``version`` is the
        sequence number of the latest log row that added or confirmed the record, or null if none.
        """
        claims = self.claims.read(days if days is None else {day[:2] for day in days})
        # Use a struct as the join key so that records with a null ID also match.
        address = struct(*RECORD_ADDRESS_COLUMNS)
        latest_claims = claims.groupBy(address.alias("address")).agg(
            F.max("seq").alias("confirmed"), lit(True).alias("is_claimed")
        )
        keys = self.keys(days)
        # Avoid a broadcast: the ledger is mostly paths, so even a large one looks small on disk.
        return keys.join(
            latest_claims.hint("merge"), address == col("address"), "left"
        ).select(
            *keys.columns,
            coalesce("is_claimed", col("from_tree").isNull()).alias("is_owned"),
            greatest("seq", "confirmed").alias("version"),
        )

    def land(
        self,
        added: DataFrame | None = None,
        removed: DataFrame | None = None,
        claimed: DataFrame | None = None,
    ) -> int:
        """Commit one landing and return the number of records ``added``.

        ``removed`` and ``claimed`` are rows from :meth:`keys`. A claim's ``seq`` is that of the log
        row confirming the record, or null. The ledger is written last, so a retry after an
        interruption makes the same claims and publishes them to the change feed again.
        """
        metadata = self.stored.note()
        schema = self.stored.schema
        landing_id = self.landings() + 1
        record_dfs = []
        change_dfs = []
        if added is not None:
            record_dfs.append(
                conform_to_schema(added.withColumn("landing", lit(landing_id)), schema)
            )
        if removed is not None:
            tombstone_cols = {"is_marker": lit(True), "removed_by": lit(landing_id)}
            record_dfs.append(
                conform_to_schema(
                    removed.select(*_ENTRY_FIELDS, "landing").withColumns(
                        tombstone_cols
                    ),
                    schema,
                )
            )
        if claimed is not None:
            change_dfs.append(claimed.withColumn("change", lit("claimed")))
        with self.stored.swap() as staging:
            if record_dfs:
                staging.table.append(reduce(DataFrame.union, record_dfs))
                change_type = when(col("is_marker"), "removed").otherwise("added")
                change_dfs.append(
                    staging.table.read().withColumn("change", change_type)
                )
            counts = self._announce(landing_id, change_dfs)
            tombstone_count = metadata.get("markers", 0) + counts["removed"]
            staging.note.update(metadata, landings=landing_id, markers=tombstone_count)
            staging.note.setdefault("oldest", landing_id - 1)
        if claimed is not None:
            self.claims.append(claimed.withColumns(year_month(col("day"))))
        return counts["added"]

    def changes(self, after: int = 0, last: int | None = None) -> DataFrame:
        """Return the ``added``, ``removed`` and ``claimed`` changes since landing ``after``."""
        landing_ids = range(after + 1, (self.landings() if last is None else last) + 1)
        if not landing_ids:
            return empty_frame(self.stored.spark, CHANGES_SCHEMA)
        return self.stored.spark.read.schema(CHANGES_SCHEMA).parquet(
            *map(self._feed_folder, landing_ids)
        )

    def vacuum(self, max_dead_share: float = 0.0, max_writes: int = 16) -> DataFrame:
        """Compact day partitions with too many tombstones or writes, purging deleted records.

        Query results and record addresses are unchanged. Returns the directory names of each
        rewritten partition, with its ``records_kept`` and ``records_dropped`` counts.
        """
        write_id = regexp_extract(
            input_file_name(), f"/{WRITE_ID_PATTERN.pattern}[^/]*$", 1
        )
        tombstone_count = count("is_marker")
        record_count = count("*") - tombstone_count
        needs_vacuum = (tombstone_count > max_dead_share * record_count) | (
            count_distinct("write") > max_writes
        )
        partition_stats = (
            self.stored.read()
            .select(*self.stored.folder_names(), "is_marker", write_id.alias("write"))
            .groupBy(*self.stored.levels)
            .agg(
                (record_count - tombstone_count).alias("records_kept"),
                tombstone_count.alias("records_dropped"),
                needs_vacuum.alias("is_due"),
            )
            .where("is_due")
            .drop("is_due")
        )
        if to_vacuum := partition_stats.collect():
            days = [row[:-2] for row in to_vacuum]
            metadata = self.stored.note()
            with self.stored.swap(days) as staging:
                staging.table.append(self.read(days))
                dropped_count = sum(row.records_dropped for row in to_vacuum)
                staging.note.update(
                    metadata, markers=metadata["markers"] - dropped_count
                )
                if dropped_count:
                    staging.note["oldest"] = metadata["landings"]
        return report_frame(self.stored.spark, to_vacuum, partition_stats.schema)

    def fold_ledger(self, max_writes: int = 16) -> int:
        """Compact ledger partitions with too many writes and return how many were rewritten.

        The latest claim for each live record is retained, so :meth:`holdings` is unchanged.
        """
        months = {
            month
            for month in self.claims.partitions()
            if len(
                {WRITE_ID_PATTERN.match(name)[1] for name in self.claims.files(month)}
            )
            > max_writes
        }
        if months:
            days = [day for day in self.stored.partitions() if day[:2] in months]
            address = struct(*RECORD_ADDRESS_COLUMNS)
            live_addresses = self.keys(days).select(address.alias("address"))
            claims = self.claims.read(months).join(
                live_addresses, address == col("address"), "left_semi"
            )
            self.claims.replace_partitions(
                keep_last(claims, RECORD_ADDRESS_COLUMNS, ["seq"]), months
            )
        return len(months)

    def needs_upgrade(self) -> bool:
        """Return whether the table has records but no landing metadata."""
        return not self.stored.note() and bool(self.stored.partitions())

    def number_records(self) -> int:
        """Atomically assign all records of a legacy table to landing 1 and return their count."""
        df = self.stored.read()
        if not df.dropna(subset="landing").isEmpty():
            raise ValueError(
                f"{self.path} has numbered landings; restore its _swaps folder"
            )
        with self.stored.swap(self.stored.partitions()) as staging:
            staging.table.append(df.withColumn("landing", lit(1)))
            counts = self._announce(
                1, [staging.table.read().withColumn("change", lit("added"))]
            )
            staging.note.update(landings=1, markers=0, oldest=1)
        return counts["added"]

    def _split(
        self, days: DayPartitions, as_of: int | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return all stored records and the tombstoned addresses (None if the table has none)."""
        df = self.stored.read(days)
        metadata = self.stored.note()
        if as_of is not None:
            latest = self.landings()
            if not (earliest := metadata.get("oldest", latest)) <= as_of <= latest:
                raise ValueError(
                    f"{self.path} can be read as of landings {earliest} to {latest}"
                )
            df = df.where(coalesce("removed_by", "landing") <= as_of)
        if not metadata.get("markers"):
            return df.drop(*MARKER_SCHEMA.names), None
        records = df.where(col("is_marker").isNull()).drop(*MARKER_SCHEMA.names)
        return records, df.where("is_marker").select(RECORD_ADDRESS_COLUMNS)

    def _announce(self, landing_id: int, change_dfs: list[DataFrame]) -> dict[str, int]:
        feed = reduce(
            DataFrame.union,
            (conform_to_schema(df, CHANGES_SCHEMA) for df in change_dfs),
        )
        observation = Observation()
        counts = [
            count_if(col("change") == change_type).alias(change_type)
            for change_type in ("added", "removed")
        ]
        observed_df = feed.withColumn("landing", lit(landing_id).cast(LONG)).observe(
            observation, *counts
        )
        observed_df.write.mode("overwrite").parquet(self._feed_folder(landing_id))
        return observation.get

    def _feed_folder(self, landing_id: int) -> str:
        return f"{self.feed_path}/landing-{landing_id}"
