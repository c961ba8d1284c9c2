"""Tests for retiring files whose records are claimed, and for time travel to earlier landings."""

import json
from datetime import date

import pytest

from stridelake.cli import main
from stridelake.plans.rebuild import rebuild, refresh
from stridelake.plans.retirement import adopt, plan_retirement
from stridelake.plans.revisions import revised_records
from stridelake.schemas import SOURCE_CATEGORY_BY_TABLE, SUMMARIES
from tests.builders import list_data_files, write_raw_files, make_raw_file, summary
from tests.compare import collect_sorted_rows
from tests.test_ingest import land
from tests.test_rebuild import make_heart_rate_file, collect_heart_rates


def collect_retirement_plan(lake):
    with lake.scratch("plan") as scratch:
        rows = collect_sorted_rows(plan_retirement(lake, scratch, [SUMMARIES]))
    return {path.rpartition("/")[2]: tuple(stats) for _, path, *stats in rows}


def test_retirement_plan_reports_unclaimed_records_until_adopted(lake):
    write_raw_files(
        lake,
        make_raw_file(SUMMARIES, "2025-01-05", [summary(1), summary(2), summary(3)]),
    )
    write_raw_files(lake, make_raw_file(SUMMARIES, "2025-01-06", []))
    file_with_duplicates = write_raw_files(
        lake, make_raw_file(SUMMARIES, "2025-01-07", [summary(4), summary(4), {}])
    )
    land(lake, SUMMARIES, [summary(1), summary(2, distance=5)])
    assert collect_retirement_plan(lake) == {
        "day=05.json": (1, 1, False),
        "day=06.json": (0, 0, True),
        "day=07.json": (0, 3, False),
    }

    table = lake.raw(SUMMARIES)
    files_before = list_data_files(table)
    rows_before = collect_sorted_rows(table.read())
    assert adopt(lake, date(2025, 1, 6), [SUMMARIES]) == {SUMMARIES: 1}
    assert adopt(lake, categories=[SUMMARIES]) == {SUMMARIES: 3}
    landing_count = table.landings()
    assert adopt(lake, categories=[SUMMARIES]) == {SUMMARIES: 0}
    assert (list_data_files(table), table.landings()) == (files_before, landing_count)

    file_with_duplicates.unlink()
    assert collect_retirement_plan(lake) == {
        "day=05.json": (2, 0, True),
        "day=06.json": (0, 0, True),
    }
    assert collect_sorted_rows(table.read()) == rows_before


@pytest.mark.parametrize(("name", "category"), SOURCE_CATEGORY_BY_TABLE.items())
def test_adopted_records_are_rebuilt_without_source_files(lake, name, category):
    adopted_file = write_raw_files(
        lake, make_heart_rate_file(category, "2025-01-05", 1, 10)
    )
    later_file = write_raw_files(
        lake, make_heart_rate_file(category, "2025-01-06", 2, 20)
    )
    assert adopt(lake, date(2025, 1, 5), [category]) == {category: 1}
    adopted_file.unlink()
    later_file.unlink()
    rebuild(lake, [name])
    assert collect_heart_rates(lake.typed(name).read()) == {1: 10}


def test_adopted_undated_record_takes_precedence_over_later_file_edit(lake, capsys):
    imported_file = (
        write_raw_files(lake, make_raw_file(SUMMARIES, "2025-01-05", [])).parents[2]
        / "import.json"
    )
    imported_file.write_text(json.dumps([summary(1, averageHR=10)]))
    assert main(["--root", lake.root, "retire", "--adopt"]) == 0
    assert capsys.readouterr().out.endswith("files_retirable: 2\nfiles_needed: 0\n")
    rebuild(lake, ["activities"])
    imported_file.write_text(
        json.dumps([summary(2, averageHR=20), summary(1, averageHR=11)])
    )
    refresh(lake, "activities")
    assert collect_heart_rates(lake.typed("activities").read()) == {1: 10, 2: 20}


def test_time_travel_reads_each_landing_until_vacuum(lake):
    table, snapshots = lake.raw(SUMMARIES), [[]]
    for batch in (
        [summary(1, distance=1), summary(2, distance=2, calories=9)],
        [summary(1, distance=7), summary(2, distance=2.0, maxHR=180), summary(3)],
        [summary(1, distance=1)],
    ):
        land(lake, SUMMARIES, batch)
        snapshots.append(collect_sorted_rows(table.read()))
    assert [
        collect_sorted_rows(table.read(as_of=landing)) for landing in range(4)
    ] == snapshots

    def get_changed_fields(*landings):
        revisions_df = revised_records(lake, SUMMARIES, *landings)
        return dict(collect_sorted_rows(revisions_df, "activity_id", "changed_fields"))

    assert get_changed_fields(1, 2) == {1: ["distance"], 2: ["calories", "maxHR"]}
    assert get_changed_fields(1) == {2: ["calories", "maxHR"]}
    assert get_changed_fields(0) == get_changed_fields(3) == {}

    table.vacuum()
    land(lake, SUMMARIES, [summary(3, distance=3)])
    assert collect_sorted_rows(table.read(as_of=3)) == snapshots[3]
    for landing in (2, 5):
        with pytest.raises(ValueError, match="landings 3 to 4"):
            table.read(as_of=landing)
