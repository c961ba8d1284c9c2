"""Ingest tests for the claims ledger, deletion markers, change feed and feed index."""

import random
import shutil
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from stridelake.lake import Lake
from stridelake.plans.compaction import compact
from stridelake.plans.feed_index import FeedIndex
from stridelake.plans.ingest import ingest
from stridelake.plans.rebuild import build_from_files, rebuild
from stridelake.schemas import (
    DETAILS,
    FEED_SCHEMA,
    RECORDINGS,
    SOURCE_CATEGORY_BY_TABLE,
    SUMMARIES,
)
from stridelake.sources import partitioned
from stridelake.sources.datasets import IndexableLogs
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
from tests.test_ingest import FIFTH, SIXTH, land, read_payloads
from tests.test_rebuild import make_heart_rate_file, collect_heart_rates


def inject_publish_failure(monkeypatch, table):
    original_publish = partitioned.publish_json

    def failing_publish(spark, path, value):
        if f"/{table}/" in path:
            raise OSError("stopped")
        original_publish(spark, path, value)

    monkeypatch.setattr(partitioned, "publish_json", failing_publish)


@pytest.mark.parametrize(("name", "category"), SOURCE_CATEGORY_BY_TABLE.items())
def test_claimed_record_survives_file_deletion_without_partition_rewrite(
    lake, name, category
):
    fetch_logs = [
        make_response(1, 1, make_detail_document(1, TIME_AND_HEART_RATE_KEYS, (0, 10)))
    ], [make_download(1, 1, make_recording(99))]
    listed_file = write_raw_files(
        lake, make_heart_rate_file(category, "2025-01-05", 1, 10)
    )
    unlisted_file = write_raw_files(
        lake, make_heart_rate_file(category, "2025-01-06", 2, 20)
    )
    compact(lake, [category])
    table = lake.raw(category)
    compacted_files = list_data_files(table)
    for _ in range(2):
        land(lake, category, [summary(1, averageHR=10)], *fetch_logs)
    assert (list_data_files(table), table.landings()) == (compacted_files, 2)
    assert collect_sorted_rows(table.claims.read(), "day", "activity_id") == [
        (FIFTH, 1)
    ]

    listed_file.unlink()
    unlisted_file.unlink()
    rebuild(lake, [name])
    assert collect_heart_rates(lake.typed(name).read()) == {1: 10}
    write_raw_files(lake, make_heart_rate_file(category, "2025-01-05", 1, 11))
    assert compact(lake, [category]) == {category: 0}
    assert collect_sorted_rows(table.read(), "activity_id", "landing") == [(1, 1)]


def test_request_without_response_claims_only_existing_records(lake):
    existing_file = write_raw_files(
        lake, make_heart_rate_file(DETAILS, "2025-01-05", 1, 10)
    )
    land(lake, DETAILS, [summary(1), summary(2, "2025-01-06")])
    later_file = write_raw_files(
        lake, make_heart_rate_file(DETAILS, "2025-01-06", 2, 20)
    )
    compact(lake, [DETAILS])
    existing_file.unlink()
    later_file.unlink()
    compact(lake, [DETAILS])
    assert collect_sorted_rows(lake.raw(DETAILS).read(), "activity_id") == [(1,)]


def test_single_record_update_has_low_write_amplification(spark, lake, tmp_path):
    record_size, table = 50_000, lake.raw(SUMMARIES)
    notes = [
        random.Random(seed).randbytes(record_size // 2).hex() for seed in range(101)
    ]
    land(lake, SUMMARIES, [summary(i, note=notes[i]) for i in range(100)])
    with capture_tasks(spark, tmp_path) as tasks:
        land(lake, SUMMARIES, [summary(7, note=notes[100])])
    assert sum(task.written_bytes for task in tasks) < 4 * record_size
    assert_rows(
        table.changes(1).select("change", "activity_id"), [("added", 7), ("removed", 7)]
    )
    assert table.vacuum(max_dead_share=0.2).isEmpty()

    with capture_tasks(spark, tmp_path) as tasks:
        payloads = read_payloads(lake, SUMMARIES)
    assert {record["note"] for record in payloads} == set(notes) - {notes[7]}
    assert sum(task.shuffled_bytes for task in tasks) < record_size


def test_failed_landing_is_not_visible_in_table_or_change_feed(lake, monkeypatch):
    land(lake, SUMMARIES, [summary(1, name="old")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_publish_failure(patch, "raw")
        land(lake, SUMMARIES, [summary(1, name="lost")])
    land(lake, SUMMARIES, [summary(2)])
    assert read_payloads(lake, SUMMARIES) == [summary(1, name="old"), summary(2)]
    changes_df = (
        lake.raw(SUMMARIES).changes().select("landing", "change", "activity_id")
    )
    assert_rows(changes_df, [(1, "added", 1), (2, "added", 2)])


def test_file_deletion_propagates_after_interrupted_compaction(lake, monkeypatch):
    write_raw_files(lake, make_raw_file(SUMMARIES, "2025-01-05", [summary(1)]))
    file_to_delete = write_raw_files(
        lake, make_raw_file(SUMMARIES, "2025-01-06", [summary(2)])
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_publish_failure(patch, "manifests")
        compact(lake, [SUMMARIES])
    file_to_delete.unlink()
    compact(lake, [SUMMARIES])
    assert read_payloads(lake, SUMMARIES) == [summary(1)]


def test_rebuild_raises_on_partition_not_tracked_by_any_landing(lake):
    local_path(f"{lake.raw(SUMMARIES).path}/year=2025/month=01/day=2025-01-05").mkdir(
        parents=True
    )
    with pytest.raises(ValueError, match="_swaps"):
        rebuild(lake, ["activities"])


def test_incremental_ingest_parses_only_requested_day_and_new_rows(
    spark, lake, tmp_path
):
    def append_to_feed(rows, readable_seqs):
        make_df(spark, FEED_SCHEMA, rows).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        payload = when(col("seq").isin(readable_seqs), col("payload"))
        feed_df = spark.read.parquet(str(tmp_path / "feed"))
        guarded_df = feed_df.withColumn(
            "payload", payload.otherwise(raise_error("parsed again"))
        )
        return IndexableLogs(
            **vars(replace(logs(spark), feed=guarded_df)), name="service"
        )

    initial_rows = [
        listing(seq, summary(seq, f"2025-01-0{5 + seq % 3}")) for seq in range(1, 7)
    ]
    service_logs = append_to_feed(
        [*initial_rows, listing(7, summary(None, "2025-01-06"))], list(range(8))
    )
    assert ingest(lake, service_logs, FIFTH, FIFTH, [SUMMARIES]) == {SUMMARIES: 2}
    late_rows = [
        listing(0, summary(8, "2025-01-06")),
        listing(90, summary(9)),
        listing(91, "{"),
    ]
    assert ingest(
        lake, append_to_feed(late_rows, [0, 1, 4, 90, 91]), SIXTH, SIXTH, [SUMMARIES]
    ) == {SUMMARIES: 3}
    assert ingest(lake, append_to_feed([], [3, 6, 90]), FIFTH, FIFTH, [SUMMARIES]) == {
        SUMMARIES: 3
    }

    assert_rows(
        lake.raw(SUMMARIES).read().select("activity_id"), zip([1, 3, 4, 6, 8, 9])
    )
    assert_rows(lake.quarantined("listings").select("seq"), [(7,), (91,)])
    expected_day_counts = [(FIFTH, 3), (SIXTH, 3), (date(2025, 1, 7), 2), (None, 2)]
    assert_rows(FeedIndex(lake, "service").days(), expected_day_counts)


def test_shuffle_size_scales_with_requested_payloads_without_broadcast(
    spark, lake, tmp_path, no_broadcast
):
    payload_size = 50_000
    path = str(tmp_path / "downloads")
    downloads = [
        make_download(i, i, random.Random(i).randbytes(payload_size))
        for i in range(300)
    ]
    service_logs = logs(spark, [summary(0), summary(150), summary(299)], [], downloads)
    service_logs.downloads.write.parquet(path)
    service_logs = replace(service_logs, downloads=spark.read.parquet(path))
    with capture_tasks(spark, tmp_path) as tasks:
        assert ingest(lake, service_logs, FIFTH, FIFTH, [RECORDINGS]) == {RECORDINGS: 3}
    assert (
        3 * payload_size
        < sum(task.shuffled_bytes for task in tasks)
        < 15 * payload_size
    )


def test_lake_works_after_move_to_filesystem_only_spark_can_access(
    spark, lake, tmp_path, mounted
):
    files = [
        make_heart_rate_file(RECORDINGS, "2025-01-05", 1, 10),
        make_raw_file("fit", "2025-01-05", b"", "/2.zip"),
    ]
    write_raw_files(lake, *files)
    compact(lake, [RECORDINGS])
    shutil.copytree(
        local_path(lake.root), tmp_path / "moved", copy_function=shutil.copyfile
    )
    shutil.rmtree(local_path(lake.root))

    moved_lake = Lake(spark, f"{mounted}/moved")
    assert (
        land(
            moved_lake,
            RECORDINGS,
            [summary(3)],
            [],
            [make_download(1, 3, make_recording(30))],
        )
        == 1
    )
    assert collect_sorted_rows(
        moved_lake.raw(RECORDINGS).changes(after=1), "activity_id"
    ) == [(3,)]
    rebuild(moved_lake, ["fit_records"])
    assert collect_heart_rates(moved_lake.typed("fit_records").read()) == {1: 10, 3: 30}
    assert collect_sorted_rows(
        moved_lake.quarantined("recordings"), "path", "size_bytes"
    ) == [(files[1]["path"], 0)]
    result = build_from_files(
        moved_lake, "fit_records", [*(file["path"] for file in files), "4.zip"]
    )
    assert collect_heart_rates(result.rows) == {1: 10}
    assert collect_sorted_rows(result.skipped, "reason") == [
        ("bad_archive",),
        ("missing",),
    ]
