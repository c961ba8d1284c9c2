"""Tests for streaming jobs with out-of-order input and batch retries after post-write failures."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import monotonically_increasing_id

from stridelake import schemas
from stridelake.queries import expected_sql
from stridelake.session import session_defaults
from stridelake.sources.datasets import load
from stridelake.streaming.feed import DailyTotals, DetailMatches, SyncSessions
from stridelake.streaming.samples import HeartRateEpisodes, SampleWindows
from stridelake.streaming.tables import SummaryUpsertJob
from tests.builders import (
    NOON,
    make_df,
    listing,
    local_path,
    make_response,
    summary,
)
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.event_log import capture_tasks


def deliver(job, *input_dfs, fail_once=False):
    """Append rows to the source directories and run the job from its checkpoint until caught up."""
    streams = []
    for index, df in enumerate(input_dfs):
        source_dir = f"{job.lake.root}/inbox-{index}"
        df.coalesce(1).write.mode("append").parquet(source_dir)
        streams.append(job.lake.spark.readStream.schema(df.schema).parquet(source_dir))
    if fail_once:
        original_write_batch = job.write_batch

        def write_then_fail(batch_df, batch_id):
            original_write_batch(batch_df, batch_id)
            raise OSError("lost before the commit")

        job.write_batch = write_then_fail
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            job.start(*streams).awaitTermination()
        job.write_batch = original_write_batch
    job.start(*streams).awaitTermination()


@pytest.mark.parametrize(
    ("name", "make_job", "tables"),
    [
        ("stream_daily_totals", DailyTotals, ["activity_feed"]),
        ("stream_sync_sessions", SyncSessions, ["activity_feed"]),
        ("stream_match_details", DetailMatches, ["activity_feed", "detail_responses"]),
        ("stream_sample_windows", SampleWindows, ["fit_records"]),
        (
            "stream_heart_rate_episodes",
            partial(HeartRateEpisodes, chunk_sec=31),
            ["fit_records"],
        ),
    ],
)
def test_results_are_independent_of_arrival_order_and_restarts(
    spark, lake, odd_folder, name, make_job, tables
):
    job = make_job(lake)
    shuffled_dfs = [load(spark, odd_folder, table) for table in tables]
    for batch_index in (0, 1):
        batch_dfs = [
            df.where(monotonically_increasing_id() % 2 == batch_index)
            for df in shuffled_dfs
        ]
        deliver(job, *batch_dfs, fail_once=batch_index == 1)
    if "activity_feed" in tables:
        deliver(job, *shuffled_dfs)
    else:
        assert not local_path(f"{job.folder}/checkpoint/state").exists()
    assert not job.result().isEmpty()
    assert_matches_sql(job.result(), expected_sql()[name], odd_folder)


def deliver_logs(job, listings, responses):
    spark = job.lake.spark
    deliver(
        job,
        make_df(spark, schemas.FEED_SCHEMA, listings),
        make_df(spark, schemas.RESPONSES_SCHEMA, responses),
    )


def test_matching_scans_feed_once_and_uses_one_join_state_store(spark, lake, tmp_path):
    job = DetailMatches(lake)
    invalid_listings = [listing(seq, "[]") for seq in range(10, 1010)]
    null_time_listing = {**listing(2, summary(1)), "fetched_at": None}
    feed = [
        *[listing(1, summary(1))] * 2,
        null_time_listing,
        listing(3, None),
        listing(4, summary(2)),
    ]
    responses = [
        *[make_response(7, 1, summary(1), after_sec=3600)] * 2,
        make_response(8, None, summary(2)),
    ]
    with capture_tasks(spark, tmp_path) as tasks:
        deliver_logs(
            job, [*feed, listing(None, summary(3)), *invalid_listings], responses
        )
    unmatched_rows = [(2, None, 1, None), (4, None, 2, None), (None, None, 3, None)]
    assert_rows(job.result(), [(1, 7, 1, 3600), *unmatched_rows])
    assert sum(task.read_rows for task in tasks) < 1.5 * len(invalid_listings)
    state_stores = local_path(f"{job.folder}/checkpoint/state").glob(
        "*/0/**/1.changelog"
    )
    # Each partition has one deduplication state store per input log, plus one for the join.
    assert len(list(state_stores)) == 3


@pytest.mark.parametrize(
    ("setting", "value"),
    [
        ("join.stateFormatVersion", "2"),
        (
            "stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
        ),
    ],
)
def test_matching_resumes_from_checkpoint_with_different_state_format(
    spark, lake, setting, value
):
    job = DetailMatches(lake)
    with session_defaults(spark, {f"spark.sql.streaming.{setting}": value}):
        deliver_logs(job, [listing(1, summary(1))], [])
    deliver_logs(job, [], [make_response(7, 1, summary(1), after_sec=5)])
    assert_rows(job.result(), [(1, 7, 1, 5)])


def test_upsert_keeps_highest_seq_when_listings_arrive_late(spark, lake):
    job = SummaryUpsertJob(lake)
    deliver(
        job,
        make_df(
            spark, schemas.FEED_SCHEMA, [listing(5, summary(1)), listing(6, summary(2))]
        ),
    )
    late_listings = [
        listing(4, summary(1, name="stale")),
        listing(7, summary(2)),
        listing(8, "[]"),
    ]
    other_day_listing = listing(3, summary(1, "2025-1-9"))
    deliver(
        job,
        make_df(spark, schemas.FEED_SCHEMA, [*late_listings, other_day_listing]),
        fail_once=True,
    )
    assert collect_sorted_rows(job.result(), "activity_id", "seq") == [
        (1, 3),
        (1, 5),
        (2, 7),
    ]
    assert collect_sorted_rows(
        lake.quarantined("listings"), "seq", "reject_reason"
    ) == [(8, "bad_json")]


def test_daily_totals_exclude_days_with_no_remaining_activities(spark, lake):
    job = DailyTotals(lake)
    deliver(
        job, make_df(spark, schemas.FEED_SCHEMA, [listing(1, summary(1, distance=5))])
    )
    deliver(
        job,
        make_df(
            spark,
            schemas.FEED_SCHEMA,
            [listing(2, summary(1, "2024-12-31", distance=7))],
        ),
    )
    assert collect_sorted_rows(job.result(), "activity_count", "distance_m") == [
        (1, 7.0)
    ]
    assert collect_sorted_rows(job.totals.read(), "month", "activity_count") == [
        (1, 0),
        (12, 1),
    ]


def test_late_samples_merge_and_split_episodes(spark, lake):
    job = HeartRateEpisodes(lake)

    def deliver_and_collect_episodes(heart_rate, *offsets_sec):
        timestamps = [NOON + timedelta(seconds=offset) for offset in offsets_sec]
        deliver(
            job,
            make_df(
                spark,
                schemas.FIT_RECORDS_SCHEMA,
                [(1, ts, heart_rate) for ts in timestamps],
            ),
        )
        return collect_sorted_rows(job.result(), "sample_count", "peak_heart_rate")

    assert deliver_and_collect_episodes(160, -60, -30, 30, 60, 90) == [(3, 160)]
    assert deliver_and_collect_episodes(190, 0) == [(6, 190)]
    assert deliver_and_collect_episodes(None, -1) == [(4, 190)]
