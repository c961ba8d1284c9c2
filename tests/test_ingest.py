import json
import os
import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, raise_error, when

from stridelake.lake import Lake
from stridelake.plans.compaction import RawLayer, compact, stored_keys, vacuum
from stridelake.plans.ingest import ingest
from stridelake.schemas import CATEGORIES, DETAILS, FEED_SCHEMA, RECORDINGS, SUMMARIES
from stridelake.sources.datasets import ServiceLogs
from tests.builders import (
    list_data_files,
    make_detail_document,
    make_download,
    listing,
    local_path,
    logs,
    write_raw_files,
    make_raw_file,
    make_response,
    summary,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.event_log import capture_tasks

FIFTH, SIXTH = date(2025, 1, 5), date(2025, 1, 6)


def land(lake, category, *inputs):
    return ingest(lake, logs(lake.spark, *inputs), date.min, date.max, [category])[
        category
    ]


def read_payloads(lake, category):
    rows = collect_sorted_rows(
        lake.raw(category).read(), "day", "activity_id", "payload"
    )
    return [json.loads(payload) for _, _, payload in rows]


def list_raw_data_files(lake):
    return {category: list_data_files(lake.raw(category)) for category in CATEGORIES}


def make_full_logs(spark):
    summaries = [
        summary(1, name="a", tags={"x": 1, "y": 2}),
        summary(2, "2025-01-06"),
        summary(None),
    ]
    return logs(
        spark,
        summaries,
        [make_response(1, 1, make_detail_document(1, []))],
        [make_download(1, 2, b"bytes")],
    )


def test_upsert_replaces_entire_record_and_vacuum_rewrites_one_partition(lake):
    summaries = [summary(1, name="old", extra=1), summary(2), summary(3, "2025-01-06")]
    assert land(lake, SUMMARIES, summaries) == 3
    files_before = list_data_files(lake.raw(SUMMARIES))
    assert (
        land(lake, SUMMARIES, [summary(1, name="draft"), summary(1, name="new")]) == 2
    )
    assert read_payloads(lake, SUMMARIES) == [summary(1, name="new"), *summaries[1:]]
    assert files_before.items() < list_data_files(lake.raw(SUMMARIES)).items()
    assert collect_sorted_rows(lake.raw(SUMMARIES).vacuum()) == [
        ("2025", "01", "2025-01-05", 2, 1)
    ]
    assert read_payloads(lake, SUMMARIES) == [summary(1, name="new"), *summaries[1:]]
    assert lake.raw(SUMMARIES).stored.read().count() == 3
    unchanged_files = (
        files_before.items() & list_data_files(lake.raw(SUMMARIES)).items()
    )
    assert [name.split("/")[2] for name, _ in unchanged_files] == ["day=2025-01-06"]


def test_upsert_in_bucketed_lake_leaves_other_buckets_unchanged(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), buckets=8)
    write_raw_files(
        lake,
        *(
            make_raw_file(SUMMARIES, "2025-01-05", [summary(i)], account_id=i)
            for i in range(1, 20)
        ),
    )
    compact(lake, [SUMMARIES])
    files_before = list_data_files(lake.raw(SUMMARIES))
    land(Lake(spark, str(tmp_path)), SUMMARIES, [summary(1, name="new")])
    assert vacuum(lake, max_dead_share=0)[SUMMARIES] == 1
    assert (
        len(files_before) > 4
        and len(files_before.items() - list_data_files(lake.raw(SUMMARIES)).items())
        == 1
    )
    payloads = read_payloads(lake, SUMMARIES)
    assert len(payloads) == 19 and summary(1, name="new") in payloads
    with pytest.raises(ValueError, match="while it is new"):
        Lake(spark, str(tmp_path), buckets=9)


def test_replay_modifies_no_files_even_with_reordered_json_keys(spark, lake):
    assert ingest(lake, make_full_logs(spark), FIFTH, SIXTH) == {
        SUMMARIES: 2,
        DETAILS: 1,
        RECORDINGS: 1,
    }
    files_before = list_raw_data_files(lake)
    assert ingest(lake, make_full_logs(spark), FIFTH, SIXTH) == {
        SUMMARIES: 2,
        DETAILS: 0,
        RECORDINGS: 0,
    }
    land(lake, SUMMARIES, [{"tags": {"y": 2, "x": 1}, "name": "a", **summary(1)}])
    assert list_raw_data_files(lake) == files_before

    assert collect_sorted_rows(
        lake.quarantined("listings"), "seq", "reject_reason"
    ) == [(2, "no_id")]
    unanswered_df = lake.quarantined("detail_requests").union(
        lake.quarantined("recording_requests")
    )
    reasons = collect_sorted_rows(unanswered_df, "activity_id", "reason")
    assert reasons == [(1, "no_download"), (2, "no_usable_response")]


def test_deduplicates_only_requested_account_days(lake):
    dirty_records = [
        make_detail_document(1, ["old"]),
        {"no": "id"},
        make_detail_document(1, ["last"]),
    ]
    write_raw_files(
        lake,
        *(
            make_raw_file(DETAILS, "2025-01-05", dirty_records, account_id=account_id)
            for account_id in (1, 2)
        ),
    )
    assert land(lake, DETAILS, [summary(1)], [make_response(1, 1, {})]) == 1
    stored_df = lake.raw(DETAILS).read()
    assert collect_sorted_rows(stored_df, "account_id", "position") == [
        (1, 2),
        (2, 0),
        (2, 1),
        (2, 2),
    ]


def test_first_download_is_stored_and_never_overwritten(lake):
    write_raw_files(lake, make_raw_file(RECORDINGS, "2025-01-05", b"", "/1.zip"))
    downloads = [
        make_download(1, 1, None),
        make_download(3, 1, b"later"),
        make_download(2, 1, b"first"),
    ]
    assert (
        land(lake, RECORDINGS, [summary(1), summary(1, "2025-01-06")], [], downloads)
        == 1
    )
    stored_df = lake.raw(RECORDINGS).read()
    assert collect_sorted_rows(stored_df, "day", "content") == [
        (FIFTH, b""),
        (SIXTH, b"first"),
    ]


def test_date_range_is_inclusive_and_ends_today_by_default(spark, lake):
    days = [date.today() + timedelta(days=offset) for offset in (-2, -1, 0, 2)]
    service_logs = logs(
        spark, [summary(i, day.isoformat()) for i, day in enumerate(days)]
    )
    ingest(lake, service_logs, since=days[1].isoformat(), categories=[SUMMARIES])
    assert_rows(lake.raw(SUMMARIES).read().select("day"), [(days[1],), (days[2],)])


@pytest.mark.parametrize(
    "arguments", [["2025-02-30"], [FIFTH, "soon"], [FIFTH, SIXTH, ["laps"]]]
)
def test_rejects_invalid_arguments_before_writing(spark, lake, arguments):
    with pytest.raises(ValueError):
        ingest(lake, make_full_logs(spark), *arguments)
    assert not local_path(lake.root).exists()


def test_retry_completes_partially_failed_ingest(spark, lake):
    full_logs = make_full_logs(spark)
    unreadable_df = full_logs.responses.withColumn(
        "payload", raise_error("log lost").cast("string")
    )
    with pytest.raises(Exception, match="log lost"):
        ingest(
            lake,
            ServiceLogs(full_logs.feed, unreadable_df, full_logs.downloads),
            FIFTH,
            SIXTH,
        )
    files_after_failure = list_raw_data_files(lake)
    assert [bool(files) for files in files_after_failure.values()] == [
        True,
        False,
        False,
    ]

    assert ingest(lake, full_logs, FIFTH, SIXTH) == {
        SUMMARIES: 2,
        DETAILS: 1,
        RECORDINGS: 1,
    }
    assert list_raw_data_files(lake)[SUMMARIES] == files_after_failure[SUMMARIES]
    assert stored_keys(lake).count() == 4


def test_staging_files_from_killed_write_are_never_committed(lake):
    table_path = local_path(lake.raw(RECORDINGS).path)
    # Simulate output from tasks that finished before their application crashed.
    for staging_dir in (
        ".spark-staging-1",
        "_temporary/0/task_202501050000_0001_m_000000",
    ):
        partition_dir = table_path / staging_dir / "year=2025/month=01/day=2025-01-05"
        partition_dir.mkdir(parents=True)
        (partition_dir / "part-00000.parquet").write_bytes(b"PAR1 cut off")
    assert (
        land(lake, RECORDINGS, [summary(1)], [], [make_download(1, 1, b"bytes")]) == 1
    )
    assert collect_sorted_rows(lake.raw(RECORDINGS).read(), "content") == [(b"bytes",)]


def test_recompaction_adds_new_files_and_preserves_ingested_updates(lake):
    write_raw_files(
        lake,
        make_raw_file(
            SUMMARIES, "2025-01-05", [summary(1, name="file", deep={"é": [1.5, None]})]
        ),
    )
    assert compact(lake, [SUMMARIES]) == {SUMMARIES: 1}
    assert read_payloads(lake, SUMMARIES) == [
        summary(1, name="file", deep={"é": [1.5, None]})
    ]
    land(lake, SUMMARIES, [summary(1, name="feed")])
    write_raw_files(lake, make_raw_file(SUMMARIES, "2025-01-06", [summary(2)]))
    assert compact(lake, [SUMMARIES]) == {SUMMARIES: 1}
    assert read_payloads(lake, SUMMARIES) == [summary(1, name="feed"), summary(2)]


def test_only_changed_files_are_pending_regardless_of_mtime(lake):
    unchanged_file = write_raw_files(
        lake, make_raw_file(SUMMARIES, "2025-01-05", [summary(1)])
    )
    write_raw_files(lake, make_raw_file(SUMMARIES, "2025-01-06", [summary(2)]))
    compact(lake, [SUMMARIES])
    changed_file = write_raw_files(
        lake, make_raw_file(SUMMARIES, "2025-01-06", [summary(3)])
    )
    for file in (unchanged_file, changed_file):
        os.utime(file, (10**9, 10**9))
    with lake.scratch("test") as scratch:
        assert collect_sorted_rows(
            RawLayer(lake, SUMMARIES, scratch).pending_files(), "day"
        ) == [(SIXTH,)]


def test_only_requested_payloads_are_parsed_or_shuffled_and_replay_shuffles_no_blobs(
    spark, lake, tmp_path
):
    blob_size = 200_000
    blobs = [random.Random(seed).randbytes(blob_size) for seed in range(30)]
    responses = [
        make_response(i, i, {"activityId": i, "x": blob.hex()})
        for i, blob in enumerate(blobs)
    ]
    downloads = [make_download(i, i, blob) for i, blob in enumerate(blobs)]
    for name, df in vars(
        logs(spark, [summary(0), summary(29)], responses, downloads)
    ).items():
        df.coalesce(1).write.parquet(str(tmp_path / name))
    stored_logs = ServiceLogs(
        *(
            spark.read.parquet(str(tmp_path / field))
            for field in ServiceLogs.__match_args__
        )
    )
    guarded = when(col("activity_id").isin(0, 29), col("payload"))
    guarded = stored_logs.responses.withColumn(
        "payload", guarded.otherwise(raise_error("unasked"))
    )

    def measure_shuffle_bytes(category):
        with capture_tasks(spark, tmp_path) as tasks:
            ingest(
                lake, replace(stored_logs, responses=guarded), FIFTH, FIFTH, [category]
            )
        return sum(task.shuffled_bytes for task in tasks)

    assert measure_shuffle_bytes(DETAILS) < 20 * blob_size
    assert blob_size < measure_shuffle_bytes(RECORDINGS) < 10 * blob_size
    assert measure_shuffle_bytes(RECORDINGS) < blob_size / 10
