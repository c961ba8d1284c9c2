"""Tests for lake verification and repair. All data loss and corruption is simulated."""

import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stridelake.cli import main
from stridelake.plans.compaction import compact, vacuum
from stridelake.plans.ingest import ingest
from stridelake.plans.rebuild import rebuild, refresh
from stridelake.plans.verification import RepairCounts, repair, verify
from stridelake.schemas import DETAILS, RECORDINGS, SUMMARIES
from tests.builders import (
    list_data_files,
    make_detail_document,
    make_download,
    local_path,
    logs,
    write_raw_files,
    make_raw_file,
    make_recording,
    make_response,
    summary,
)
from tests.compare import collect_sorted_rows
from tests.test_ingest import land


def collect_problems(lake, category=SUMMARIES, **options):
    return collect_sorted_rows(
        verify(lake, [category], **options), "activity_id", "problem"
    )


def get_data_file_paths(table):
    return {local_path(table.path) / name for name in list_data_files(table)}


def overwrite_column(path, column_name, value):
    arrow_table = pq.ParquetFile(path).read()
    column = pa.array([value] * len(arrow_table), arrow_table[column_name].type)
    pq.write_table(
        arrow_table.set_column(
            arrow_table.schema.get_field_index(column_name), column_name, column
        ),
        path,
    )
    path.with_name(f".{path.name}.crc").unlink()


def test_lake_passes_verification_when_empty_and_after_each_job(lake):
    assert verify(lake).isEmpty()
    noncanonical_json = '[{"activityId": 3, "distance": 1e2, "calories": 1.50}, {}]'
    write_raw_files(lake, make_raw_file(SUMMARIES, "2025-01-06", noncanonical_json))
    write_raw_files(
        lake,
        make_raw_file(
            SUMMARIES, "2025-01-05", [summary(1), summary(2), summary(2), {}]
        ),
    )
    land(lake, SUMMARIES, [summary(1, distance=5), summary(2), summary(4)])
    assert collect_problems(lake) == []
    write_raw_files(lake, make_raw_file(SUMMARIES, "2025-01-05", [summary(5), {}]))
    compact(lake, [SUMMARIES])
    vacuum(lake, 0)
    landings_before = lake.raw(SUMMARIES).landings()
    assert repair(lake, categories=[SUMMARIES]) == {SUMMARIES: RepairCounts()}
    assert lake.raw(SUMMARIES).landings() == landings_before


def test_distinguishes_lost_correction_from_reappearing_stale_record(
    spark, lake, no_broadcast
):
    table = lake.raw(SUMMARIES)
    write_raw_files(
        lake, make_raw_file(SUMMARIES, "2025-01-05", [summary(1), summary(2)])
    )
    compact(lake, [SUMMARIES])
    compacted_files = get_data_file_paths(table)
    corrections = [summary(1, distance=5), summary(2, distance=6)]
    land(lake, SUMMARIES, corrections)
    for data_file in get_data_file_paths(table) - compacted_files:
        data_file.unlink()
    rebuild(lake, ["activities"])
    assert collect_problems(lake) == [
        (1, "lost_record"),
        (2, "lost_record"),
        (2, "surplus_record"),
    ]

    counts = repair(lake, logs(spark, corrections), [SUMMARIES])[SUMMARIES]
    assert (
        counts == RepairCounts(found=3, restored=2, removed=1)
        and collect_problems(lake) == []
    )
    refresh(lake, "activities")
    assert collect_sorted_rows(
        lake.typed("activities").read(), "activity_id", "distance_m"
    ) == [(1, 5), (2, 6)]


@pytest.mark.parametrize(
    "category, column, value",
    [(DETAILS, "payload", '{"cut'), (RECORDINGS, "content", None)],
)
def test_corrupt_payload_is_restored_only_from_matching_log_row(
    spark, lake, category, column, value
):
    def make_activity_logs(activity_id):
        responses = [
            make_response(
                7,
                activity_id,
                make_detail_document(activity_id, ["directSpeed"], [activity_id]),
            )
        ] * 2
        return logs(
            spark,
            [summary(activity_id)],
            responses,
            [make_download(7, activity_id, make_recording(activity_id))] * 2,
        )

    table = lake.raw(category)
    ingest(lake, make_activity_logs(1), date.min, date.max, [category])
    original_rows = collect_sorted_rows(table.read().drop("landing"))
    overwrite_column(*get_data_file_paths(table), column, value)
    assert collect_problems(lake, category, payloads=False) == []
    assert repair(lake, make_activity_logs(2), [category])[category].left == 1
    assert collect_problems(lake, category) == [(1, "damaged_payload")]
    assert repair(lake, make_activity_logs(1), [category])[category].left == 0
    assert collect_sorted_rows(table.read().drop("landing")) == original_rows


def test_repair_rebuilds_missing_ledger_before_source_files_are_deleted(lake):
    source_file = write_raw_files(
        lake, make_raw_file(SUMMARIES, "2025-01-05", [summary(1), summary(2)])
    )
    land(lake, SUMMARIES, [summary(1)])
    shutil.rmtree(local_path(lake.raw(SUMMARIES).claims.path))
    assert collect_problems(lake) == [(1, "lost_claim")]
    commands = "verify", "repair", "verify"
    assert [main(["--root", lake.root, command]) for command in commands] == [1, 0, 0]
    source_file.unlink()
    assert rebuild(lake, ["activities"]) == {"activities": 1}


def test_repair_reloads_duplicated_records_from_source_and_preserves_lineage(lake):
    table = lake.raw(SUMMARIES)
    source_file = write_raw_files(
        lake, make_raw_file(SUMMARIES, "2025-01-05", [summary(1), {}])
    )
    compact(lake, [SUMMARIES])
    original_rows, (data_file,) = collect_sorted_rows(
        table.read().drop("landing")
    ), get_data_file_paths(table)
    shutil.copy(data_file, data_file.with_suffix(".copy.parquet"))
    assert collect_problems(lake) == [(1, "surplus_record"), (None, "surplus_record")]
    assert repair(lake, categories=[SUMMARIES])[SUMMARIES] == RepairCounts(
        found=2, restored=2
    )
    assert collect_sorted_rows(table.read().drop("landing")) == original_rows
    source_file.unlink()
    compact(lake, [SUMMARIES])
    assert table.read().isEmpty() and collect_problems(lake) == []


def test_reingesting_key_resolves_its_lost_record_problem(lake):
    write_raw_files(
        lake, make_raw_file(SUMMARIES, "2025-01-05", [summary(1), summary(2)])
    )
    compact(lake, [SUMMARIES])
    for data_file in get_data_file_paths(lake.raw(SUMMARIES)):
        data_file.unlink()
    land(lake, SUMMARIES, [summary(2)])
    assert collect_problems(lake) == [(1, "lost_record")]
