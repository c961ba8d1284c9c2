"""Refreshes and syncs are incremental. Tests corrupt files on purpose to prove they are skipped."""

import os
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from threading import Barrier

import pytest

from stridelake.plans import ingest
from stridelake.plans.building import TableBuilder
from stridelake.plans.compaction import compact
from stridelake.plans.lineage import Lineage
from stridelake.plans.rebuild import rebuild, refresh, update_table
from stridelake.plans.sync import SyncReport, sync
from stridelake.schemas import FEED_SCHEMA, SOURCE_CATEGORY_BY_TABLE, SUMMARIES
from tests.builders import (
    list_data_files,
    make_detail_document,
    make_download,
    make_df,
    listing,
    local_path,
    logs,
    write_raw_files,
    make_raw_file,
    make_recording,
    make_response,
    summary,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.event_log import capture_tasks
from tests.odd_dataset import TIME_AND_HEART_RATE_KEYS
from tests.test_ingest import land
from tests.test_raw_tables import inject_publish_failure
from tests.test_rebuild import make_heart_rate_file, collect_heart_rates


@contextmanager
def temporarily_corrupt(files):
    """Overwrite files with zeros inside the context, preserving their size and timestamps."""

    def overwrite(file, content):
        timestamps = file.stat().st_atime_ns, file.stat().st_mtime_ns
        file.write_bytes(content)
        os.utime(file, ns=timestamps)

    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        overwrite(file, bytes(len(content)))
    yield
    for file, content in original_contents.items():
        overwrite(file, content)


@pytest.mark.parametrize(("name", "category"), SOURCE_CATEGORY_BY_TABLE.items())
def test_refresh_reads_only_changed_files_and_files_with_same_activities(
    lake, name, category
):
    write_raw_files(
        lake,
        make_heart_rate_file(category, "2025-01-01", 1, 10),
        make_heart_rate_file(category, "2025-01-05", 2, 20),
    )
    superseding_file = write_raw_files(
        lake, make_heart_rate_file(category, "2025-01-02", 1, 11)
    )
    only_copy = write_raw_files(
        lake, make_heart_rate_file(category, "2025-01-06", 3, 30)
    )
    unrelated_file = write_raw_files(
        lake, make_heart_rate_file(category, "2025-01-07", 4, 40)
    )
    write_raw_files(lake, make_heart_rate_file(category, "2025-01-08", 5, 50))
    rebuild(lake, [name])

    superseding_file.unlink()
    only_copy.unlink()
    write_raw_files(
        lake,
        make_heart_rate_file(category, "2025-01-04", 2, 19),
        make_heart_rate_file(category, "2025-01-08", 5, 51),
    )
    with temporarily_corrupt([unrelated_file]):
        changes_df = refresh(lake, name)
    assert collect_sorted_rows(changes_df.drop("year", "month")) == [(0, 1, 2, 4, True)]
    assert collect_heart_rates(lake.typed(name).read()) == {1: 10, 2: 20, 4: 40, 5: 51}
    refreshed = collect_sorted_rows(lake.typed(name).read()), collect_sorted_rows(
        Lineage(lake, name).trace()
    )
    rebuild(lake, [name])
    assert (
        collect_sorted_rows(lake.typed(name).read()),
        collect_sorted_rows(Lineage(lake, name).trace()),
    ) == refreshed


def test_refresh_applies_ingests_and_restored_files_and_recovers_from_failure(
    lake, monkeypatch
):
    table = lake.typed("activities")
    file = write_raw_files(lake, make_heart_rate_file(SUMMARIES, "2025-01-09", 1, 10))
    compact(lake, [SUMMARIES])
    backup_file = file.rename(file.with_suffix(".bak"))
    assert refresh(lake, "activities").isEmpty()
    backup_file.rename(file)
    refresh(lake, "activities")
    assert collect_heart_rates(table.read()) == {1: 10}

    land(lake, SUMMARIES, [summary(1, averageHR=5), summary(2, averageHR=20)])
    files_before = list_data_files(table)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_publish_failure(patch, "silver")
        refresh(lake, "activities")
    assert_rows(refresh(lake, "activities"), [(2025, 1, 1, 0, 0, 2, True)])
    assert (
        collect_heart_rates(table.read()) == {1: 10, 2: 20}
        and files_before.keys() < list_data_files(table).keys()
    )
    assert_rows(refresh(lake, "activities"), [(2025, 1, 0, 0, 0, 2, False)])


def test_refresh_deletes_activities_removed_from_rewritten_file(lake):
    write_raw_files(
        lake, make_raw_file(SUMMARIES, "2025-01-05", [summary(1), summary(None)])
    )
    rebuild(lake, ["activities"])
    write_raw_files(lake, make_raw_file(SUMMARIES, "2025-01-05", []))
    assert_rows(refresh(lake, "activities"), [(2025, 1, 0, 2, 0, 0, True)])
    assert not lake.typed("activities").partitions()


def test_refresh_does_not_shuffle_unchanged_rows_in_partition(spark, lake, tmp_path):
    write_raw_files(
        lake,
        make_raw_file("fit", "2025-01-05", make_recording(*[100] * 5000), "/1.zip"),
    )
    write_raw_files(
        lake, make_raw_file("fit", "2025-01-05", make_recording(20), "/2.zip")
    )
    rebuild(lake, ["fit_records"])
    write_raw_files(
        lake, make_raw_file("fit", "2025-01-06", make_recording(21), "/2.zip")
    )
    with capture_tasks(spark, tmp_path) as tasks:
        assert_rows(refresh(lake, "fit_records"), [(2025, 1, 0, 0, 1, 5001, True)])
    assert collect_heart_rates(lake.typed("fit_records").read()) == {1: 100, 2: 21}
    assert sum(task.shuffled_rows for task in tasks) < 100


def test_refresh_scans_partition_once_when_adding_rows(spark, lake, tmp_path):
    def make_fit_files(day, content, *activity_ids):
        return [
            make_raw_file("fit", day, content, f"/{activity_id}.zip")
            for activity_id in activity_ids
        ]

    write_raw_files(lake, *make_fit_files("2025-01-05", make_recording(10), 1, 3))
    write_raw_files(
        lake, *make_fit_files("2025-01-05", make_recording(*[100] * 5000), 2)
    )
    rebuild(lake, ["fit_records"])
    write_raw_files(lake, *make_fit_files("2025-01-06", make_recording(10, 11), 1, 3))
    with capture_tasks(spark, tmp_path) as tasks, lake.scratch("update") as scratch:
        changes_df = update_table(TableBuilder(lake, "fit_records", scratch), "update")
    assert_rows(changes_df, [(2025, 1, 2, 0, 0)])
    assert lake.typed("fit_records").read().count() == 5004
    assert sum(task.read_rows for task in tasks) < 6000


def test_refresh_handles_null_ids_null_timestamps_and_duplicate_summaries(lake):
    edge_cases = [summary(None), summary(1, None), *[summary(2)] * 2]
    write_raw_files(lake, make_raw_file(SUMMARIES, "2025-01-05", edge_cases))
    rebuild(lake, ["activities"])
    write_raw_files(
        lake,
        make_raw_file(
            SUMMARIES, "2025-01-05", [*edge_cases, summary(3), summary(4, None)]
        ),
    )
    expected_after_insert = [
        (2025, 1, 1, 0, 0, 3, True),
        (None, None, 1, 0, 0, 2, True),
    ]
    assert_rows(refresh(lake, "activities"), expected_after_insert)
    write_raw_files(lake, make_raw_file(SUMMARIES, "2025-01-05", [summary(3)]))
    expected_after_delete = [
        (2025, 1, 0, 2, 0, 1, True),
        (None, None, 0, 2, 0, 0, True),
    ]
    assert_rows(refresh(lake, "activities"), expected_after_delete)
    assert collect_sorted_rows(
        Lineage(lake, "activities").trace(), "activity_id", "month"
    ) == [(3, 1)]
    write_raw_files(lake, make_raw_file(SUMMARIES, "2025-01-06", []))
    assert_rows(refresh(lake, "activities"), [(2025, 1, 0, 0, 0, 1, False)])


def test_sync_of_one_new_row_skips_unchanged_partitions(spark, lake, tmp_path):
    historical_ids = range(1, 5001)
    feed = [
        listing(i, summary(i, f"2024-0{1 + i % 6}-05 08:00:00")) for i in historical_ids
    ]
    service_logs = logs(
        spark,
        [],
        [
            make_response(
                i, i, make_detail_document(i, TIME_AND_HEART_RATE_KEYS, (i * 1e6, 99))
            )
            for i in (1, 9000)
        ],
        [make_download(i, i, make_recording(98)) for i in (1, 2, 9000)],
    )
    backfill_report = sync(
        lake, replace(service_logs, feed=make_df(spark, FEED_SCHEMA, feed))
    )
    assert backfill_report == SyncReport(1, 5000, 0, 4999, 4998)

    updated_logs = replace(
        service_logs,
        feed=make_df(spark, FEED_SCHEMA, [*feed, listing(0, summary(9000))]),
    )
    root = local_path(lake.root)
    unchanged_files = [
        *root.glob("raw/**/*.parquet"),
        *root.glob("silver/activit*/**/*.parquet"),
    ]
    with temporarily_corrupt(unchanged_files), capture_tasks(spark, tmp_path) as tasks:
        assert sync(lake, updated_logs) == SyncReport(2, 1, 0, 4999, 4998)
    assert (
        sum(task.read_rows + task.shuffled_rows for task in tasks)
        < len(historical_ids) / 5
    )
    assert [lake.typed(name).read().count() for name in SOURCE_CATEGORY_BY_TABLE] == [
        5001,
        3,
        2,
    ]


def test_sync_ingests_all_three_categories_concurrently(spark, lake, monkeypatch):
    start_barrier = Barrier(3, timeout=10)

    def run_after_barrier(ingest_fn, *args):
        start_barrier.wait()
        return ingest_fn(*args)

    for name in ("land_summaries", "land_details", "land_recordings"):
        wrapped_fn = partial(run_after_barrier, getattr(ingest, name))
        monkeypatch.setattr(f"stridelake.plans.sync.{name}", wrapped_fn)
    responses_and_downloads = [
        make_response(1, 1, make_detail_document(1, TIME_AND_HEART_RATE_KEYS, (0, 99)))
    ], [make_download(1, 1, make_recording(98))]
    conf_before = spark.conf.getAll
    assert sync(
        lake, logs(spark, [summary(1)], *responses_and_downloads)
    ) == SyncReport(1, 1, 0, 0, 0)
    assert [lake.typed(name).read().count() for name in SOURCE_CATEGORY_BY_TABLE] == [
        1,
        1,
        1,
    ]
    assert spark.conf.getAll == conf_before
