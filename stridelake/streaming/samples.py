"""Streaming jobs over device samples: sliding-window aggregates and high heart rate episodes.

Neither job keeps streaming state. The history needed for late samples is stored in bucketed tables.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from stridelake.analytics.timeline import TIME_ORDER, PAUSE_SEC, Timeline
from stridelake.functions.numbers import positive_or_null
from stridelake.functions.times import from_epoch_seconds, year_month
from stridelake.lake import Lake
from stridelake.operators.joins import broadcast_if_small
from stridelake.schemas import DOUBLE, BOOLEAN, INT, LONG, struct_of
from stridelake.streaming.job import StreamJob

_CHUNK_KEY = ["activity_id", "chunk"]


class SampleWindows(StreamJob):
    """Aggregate sensor metrics over sliding event-time windows, including late samples.

    Each micro-batch appends partial aggregates per chunk, a time interval that never crosses a
    window boundary. The chunks of each window are combined on read.
    """

    name = "sample_windows"

    def __init__(self, lake: Lake, length_sec: int = 300, slide_sec: int = 60):
        if slide_sec > length_sec:
            raise ValueError("windows must not slide by more than their length")
        super().__init__(lake)
        self.length_sec = length_sec
        self.slide_sec = slide_sec
        self.chunk_sec = math.gcd(length_sec, slide_sec)
        long_fields = dict.fromkeys(
            [*_CHUNK_KEY, "samples", "beats", "with_beats", "watts", "with_watts"], LONG
        )
        self.sums = self.table_by_batch(
            "sums", [*_CHUNK_KEY, "batch"], **long_fields, speed=DOUBLE
        )

    def transform(self, samples: DataFrame) -> DataFrame:
        return Timeline(samples, self.chunk_sec).chunked()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        partial_aggregates = batch.groupBy(*_CHUNK_KEY).agg(
            F.count("*").alias("samples"),
            F.sum(positive_or_null("heart_rate")).alias("beats"),
            F.count(positive_or_null("heart_rate")).alias("with_beats"),
            F.sum("power").alias("watts"),
            F.count("power").alias("with_watts"),
            F.max("speed").alias("speed"),
        )
        self.append(self.sums, partial_aggregates, batch_id)

    def result(self) -> DataFrame:
        chunk_start = col("chunk") * self.chunk_sec
        first_window = floor((chunk_start - self.length_sec) / self.slide_sec) + 1
        windows = explode(sequence(first_window, floor(chunk_start / self.slide_sec)))
        window_start = from_epoch_seconds(col("window") * self.slide_sec).alias(
            "window_start"
        )
        return (
            self.sums.read()
            .withColumn("window", windows)
            .groupBy("activity_id", window_start)
            .agg(
                F.sum("samples").alias("sample_count"),
                try_divide(F.sum("beats"), F.sum("with_beats")).alias("avg_heart_rate"),
                try_divide(F.sum("watts"), F.sum("with_watts")).alias("avg_power"),
                F.max("speed").alias("max_speed"),
            )
        )


class HeartRateEpisodes(StreamJob):
    """Detect continuous episodes at or above a heart rate threshold.

    A late sample may extend, merge or split episodes. Each micro-batch appends its readings, then
    rereads only the affected activity chunks (one hour by default) and recomputes their runs. Runs
    that meet at a chunk boundary are merged on read; each chunk has at most two boundary runs.
    """

    name = "heart_rate_episodes"

    def __init__(
        self, lake: Lake, min_bpm: int = 160, min_sec: int = 60, chunk_sec: int = 3600
    ):
        if chunk_sec <= PAUSE_SEC:
            raise ValueError(
                f"a chunk must be longer than a pause of {PAUSE_SEC} seconds"
            )
        super().__init__(lake)
        self.min_bpm = min_bpm
        self.min_sec = min_sec
        self.chunk_sec = chunk_sec
        key_fields = dict(activity_id=LONG, chunk=LONG)
        reading_fields = dict(second=LONG, heart_rate=INT, year=INT, month=INT)
        run_schema = struct_of(
            start=LONG,
            end=LONG,
            samples=LONG,
            peak=INT,
            is_head=BOOLEAN,
            is_tail=BOOLEAN,
        )
        self.readings = self.table_by_batch(
            "readings", [*_CHUNK_KEY, "second"], **key_fields, **reading_fields
        )
        self.chunks = self.table_by_batch(
            "chunks", _CHUNK_KEY, **key_fields, runs=ArrayType(run_schema)
        )

    def transform(self, samples: DataFrame) -> DataFrame:
        chunked = Timeline(samples, self.chunk_sec).chunked()
        return chunked.withColumns(year_month(col("timestamp")))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self.lake.scratch(self.name) as scratch:
            new_readings = scratch.materialize(batch.withColumn("batch", lit(batch_id)))
            stored_readings = self.readings.read(self.readings.write(new_readings))
            affected_chunks = new_readings.select(*_CHUNK_KEY).distinct()
            count, min_chunk, max_chunk = affected_chunks.agg(
                F.count("*"), F.min("chunk"), F.max("chunk")
            ).first()
            in_range = stored_readings.where(col("chunk").between(min_chunk, max_chunk))
            readings = in_range.join(
                broadcast_if_small(affected_chunks, count), _CHUNK_KEY, "left_semi"
            )
            self.append(self.chunks, self._runs(readings), batch_id)

    def _runs(self, readings: DataFrame) -> DataFrame:
        chunk_window = TIME_ORDER.within_chunk()
        second = col("second")
        is_high = col("is_high")
        gap = second - lag(second).over(chunk_window)
        boundary_flags = {
            "opens": (gap > PAUSE_SEC) | (is_high != lag(is_high).over(chunk_window)),
            "is_head": gap.isNull(),
            "is_tail": lead(second).over(chunk_window).isNull(),
        }
        run_stats = struct(
            F.min(second).alias("start"),
            F.max(second).alias("end"),
            F.count("*").alias("samples"),
            F.max("heart_rate").alias("peak"),
            bool_or("is_head").alias("is_head"),
            bool_or("is_tail").alias("is_tail"),
        )
        return (
            readings.withColumn("is_high", zeroifnull("heart_rate") >= self.min_bpm)
            .withColumns(boundary_flags)
            .withColumn("run_no", count_if("opens").over(chunk_window))
            .where(is_high)
            .groupBy(*_CHUNK_KEY, "run_no")
            .agg(run_stats.alias("run"))
            .groupBy(*_CHUNK_KEY)
            .agg(collect_list("run").alias("runs"))
        )

    def result(self) -> DataFrame:
        runs = self.chunks.read().select("activity_id", inline("runs"))
        at_boundary = col("is_head") | col("is_tail")
        activity_window = Window.partitionBy("activity_id").orderBy("start")
        within_max_gap = col("start") - lag("end").over(activity_window) <= PAUSE_SEC
        is_continuation = (
            col("is_head") & lag("is_tail").over(activity_window) & within_max_gap
        )
        merged_runs = (
            runs.where(at_boundary)
            .withColumn("opens", ~coalesce(is_continuation, lit(False)))
            .withColumn("episode", count_if("opens").over(activity_window))
            .groupBy("activity_id", "episode")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                F.sum("samples").alias("samples"),
                F.max("peak").alias("peak"),
            )
            .drop("episode")
        )
        return (
            merged_runs.unionByName(
                runs.where(~at_boundary).select(*merged_runs.columns)
            )
            .where(col("end") - col("start") >= self.min_sec)
            .select(
                "activity_id",
                from_epoch_seconds(col("start")).alias("start_time"),
                from_epoch_seconds(col("end")).alias("end_time"),
                col("samples").alias("sample_count"),
                col("peak").alias("peak_heart_rate"),
            )
        )
