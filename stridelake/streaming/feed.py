"""Streaming views of the activity feed: daily totals, sync sessions and detail response latency."""

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    inline,
    lag,
    lit,
    make_dt_interval,
    max_by,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from stridelake.functions.json_values import as_number, get_field
from stridelake.functions.numbers import integer_divide, total
from stridelake.functions.times import MICROS_PER_SECOND, epoch_micros, year_month
from stridelake.lake import Lake
from stridelake.operators.shape import evaluate_once
from stridelake.plans.validation import (
    filter_accepted,
    validate_feed,
    validate_responses,
)
from stridelake.schemas import (
    ACCOUNT_DAY_KEY,
    DATE,
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    TIMESTAMP_NTZ,
)
from stridelake.session import session_defaults
from stridelake.streaming.job import StreamJob

_SUM_COLUMNS = ("distance_m", "duration_sec")
_ROCKSDB_JOIN_SETTINGS = {
    # One state store per partition instead of four. Existing checkpoints keep their format.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Tracking the state row count for progress metrics requires a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each store preallocates megabytes of local disk regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class DailyTotals(StreamJob):
    """Aggregate totals per account and local day, using only each activity's latest summary.

    The state holds each activity's latest summary and every day on which it has been listed.
    Each micro-batch flags the current day of its activities and recomputes only the affected days,
    so a correction retracts exactly what earlier listings contributed.
    """

    name = "daily_totals"
    output_mode = "update"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        day_fields = dict(account_id=LONG, day=DATE)
        value_fields = dict(distance_m=DOUBLE, duration_sec=DOUBLE, year=INT, month=INT)
        keys = [*ACCOUNT_DAY_KEY, "activity_id"]
        self.listed = self.table_by_batch(
            "activities",
            keys,
            **day_fields,
            activity_id=LONG,
            counts=BOOLEAN,
            **value_fields,
        )
        self.totals = self.table_by_batch(
            "table", ACCOUNT_DAY_KEY, **day_fields, activity_count=LONG, **value_fields
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        summary = struct(
            *ACCOUNT_DAY_KEY,
            as_number(get_field(col("record"), "distance")).alias("distance_m"),
            as_number(get_field(col("record"), "duration")).alias("duration_sec"),
        )
        return (
            filter_accepted(validate_feed(feed))
            .withColumns({"summary": summary, "day": struct(*ACCOUNT_DAY_KEY)})
            .groupBy("activity_id")
            .agg(
                max_by("summary", "seq").alias("summary"),
                collect_set("day").alias("days"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        month_cols = year_month(col("day"))
        is_counted = col("counts")
        with self.lake.scratch(self.name) as scratch:
            activity_days = batch_df.select("activity_id", "summary", inline("days"))
            is_current = struct(*ACCOUNT_DAY_KEY) == struct(
                "summary.account_id", "summary.day"
            )
            updates = scratch.materialize(
                activity_days.withColumns(
                    {name: col("summary")[name] for name in _SUM_COLUMNS}
                ).withColumns(
                    {**month_cols, "counts": is_current, "batch": lit(batch_id)}
                )
            )
            affected_df = self.listed.read(self.listed.write(updates))
            by_day = affected_df.join(updates, ACCOUNT_DAY_KEY, "left_semi").groupBy(
                *ACCOUNT_DAY_KEY, *month_cols
            )
            self.totals.write(
                by_day.agg(
                    count_if(is_counted).alias("activity_count"),
                    *(
                        total(when(is_counted, col(name))).alias(name)
                        for name in _SUM_COLUMNS
                    ),
                    lit(batch_id).alias("batch"),
                )
            )

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .where(col("activity_count") > 0)
            .drop("year", "month", "batch")
        )


class SyncSessions(StreamJob):
    """Deduplicate each account's feed rows and sessionize them by inactivity gap.

    Spark's session windows either drop late rows or rewrite all sessions in every batch. Instead,
    the stream aggregates into gap-sized tumbling windows (slots), which cannot span two sessions,
    and adjacent slots are merged on read. The slot count per account is bounded by elapsed time.
    """

    name = "sync_sessions"
    output_mode = "update"

    def __init__(self, lake: Lake, gap_sec: int = 600):
        super().__init__(lake)
        self.gap_sec = gap_sec
        self.slots = self.table_by_batch(
            "slots",
            ["account_id", "slot"],
            account_id=LONG,
            slot=TIMESTAMP_NTZ,
            first_fetch=TIMESTAMP_NTZ,
            last_fetch=TIMESTAMP_NTZ,
            row_count=LONG,
            rejected_rows=LONG,
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            validate_feed(feed)
            .select("seq", "account_id", "fetched_at", "reject_reason")
            .dropDuplicates(["seq"])
            .groupBy("account_id", window("fetched_at", f"{self.gap_sec} seconds"))
            .agg(
                F.min("fetched_at").alias("first_fetch"),
                F.max("fetched_at").alias("last_fetch"),
                count("*").alias("row_count"),
                count("reject_reason").alias("rejected_rows"),
            )
            .withColumn("slot", col("window.start"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append(self.slots, batch_df, batch_id)

    def result(self) -> DataFrame:
        account_window = Window.partitionBy("account_id").orderBy("slot")
        gap = col("first_fetch") - lag("last_fetch").over(account_window)
        return (
            self.slots.read()
            .withColumn("opens", gap > make_dt_interval(secs=lit(self.gap_sec)))
            .withColumn("session", count_if("opens").over(account_window))
            .groupBy("account_id", "session")
            .agg(
                F.min("first_fetch").alias("first_fetch"),
                F.max("last_fetch").alias("last_fetch"),
                F.sum("row_count").alias("row_count"),
                F.sum("rejected_rows").alias("rejected_rows"),
            )
            .drop("session")
        )


class DetailMatches(StreamJob):
    """Join each valid listing to every valid detail response that follows within the maximum wait.

    A stream-stream outer join must eventually expire unmatched rows. To avoid that, this job logs
    each listing as pending and filters that entry out on read once a match has been logged.
    """

    name = "detail_matches"

    def __init__(self, lake: Lake, max_wait_sec: int = 3600):
        super().__init__(lake)
        self.max_wait = max_wait_sec * MICROS_PER_SECOND
        match_fields = dict(seq=LONG, response_id=LONG, activity_id=LONG, wait_sec=LONG)
        self.log = self.table_by_batch("log", ["seq", "response_id"], **match_fields)

    def transform(self, feed: DataFrame, responses: DataFrame) -> DataFrame:
        fetched_micros = epoch_micros(col("fetched_at"))
        # A time slot in the join key limits frequently listed activities to nearby responses.
        slot = floor(fetched_micros / self.max_wait)
        # If inlined into the filter, each validation check would parse the record again.
        validated = evaluate_once(
            validate_feed(feed), "reject_reason", col("reject_reason")
        )
        listings = filter_accepted(validated).select(
            "seq", "activity_id", fetched_micros.alias("listed"), slot.alias("slot")
        )
        # Deduplication needs this shuffle anyway. Both branches reuse it and parse the feed once.
        # Spark would plan them differently if a source column reached the union without a rename.
        listings = listings.withColumnRenamed("seq", "listing").repartition("listing")
        valid_responses = filter_accepted(validate_responses(responses)).select(
            "response_id",
            "activity_id",
            fetched_micros.alias("answered"),
            slot.alias("slot"),
        )
        wait_micros = col("answered") - col("listed")
        matches = (
            listings.dropDuplicates(["listing"])
            .withColumn("slot", explode(array("slot", col("slot") + 1)))
            .join(
                valid_responses.dropDuplicates(["response_id"]), ["activity_id", "slot"]
            )
            .where(wait_micros.between(0, self.max_wait))
            .withColumn("wait_sec", integer_divide(wait_micros, MICROS_PER_SECOND))
        )
        entries = matches.unionByName(listings, allowMissingColumns=True)
        return entries.withColumnRenamed("listing", "seq")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append(self.log, batch_df, batch_id)

    def result(self) -> DataFrame:
        entries = self.log.read().drop("batch")
        matches = entries.where(col("response_id").isNotNull())
        pending = entries.where(col("response_id").isNull())
        return matches.unionByName(pending.join(matches, "seq", "left_anti"))

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        spark = self.lake.spark
        provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is_rocksdb = provider is None or provider.endswith(".RocksDBStateStoreProvider")
        with session_defaults(spark, _ROCKSDB_JOIN_SETTINGS if is_rocksdb else {}):
            return super().start(*streams, **trigger)
