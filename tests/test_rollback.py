import pytest

from stridelake.cli import main
from stridelake.plans.compaction import compact
from stridelake.plans.rebuild import rebuild, refresh
from stridelake.plans.rollback import RollbackCounts, landing_history, roll_back
from stridelake.plans.verification import verify
from stridelake.schemas import RECORDINGS, SUMMARIES
from tests.builders import (
    list_data_files,
    make_download,
    write_raw_files,
    make_raw_file,
    make_recording,
    summary,
)
from tests.compare import collect_sorted_rows
from tests.test_ingest import land


def records(table):
    return collect_sorted_rows(table.read().drop("landing"))


def test_rollback_is_append_only_propagates_on_refresh_and_is_reversible(
    lake, no_broadcast
):
    table = lake.raw(SUMMARIES)
    write_raw_files(
        lake,
        make_raw_file(
            SUMMARIES, "2025-01-05", [summary(1), summary(2), summary(2), {}]
        ),
    )
    compact(lake, [SUMMARIES])
    good_snapshot = records(table)
    land(lake, SUMMARIES, [summary(1, distance=-1), summary(3)])
    land(lake, SUMMARIES, [summary(1, distance=-2), summary(4, "2025-02-01 08:00:00")])
    rebuild(lake, ["activities"])
    bad_snapshot = records(table)
    files_before = list_data_files(table)

    assert roll_back(lake, SUMMARIES, to=1) == RollbackCounts(restored=3, withdrawn=3)
    assert (
        records(table) == good_snapshot
        and files_before.items() <= list_data_files(table).items()
    )
    refresh(lake, "activities")
    typed_rows = collect_sorted_rows(
        lake.typed("activities").read(), "activity_id", "distance_m"
    )
    assert typed_rows == [(1, None), (2, None), (None, None)]

    roll_back(lake, SUMMARIES, to=3)
    assert records(table) == bad_snapshot and verify(lake, [SUMMARIES]).isEmpty()
    history = collect_sorted_rows(
        landing_history(lake, SUMMARIES), "landing", "added", "removed"
    )
    assert history == [(1, 4, 0), (2, 2, 3), (3, 2, 1), (4, 3, 3), (5, 3, 3)]


def test_restored_record_keeps_original_claim_after_ledger_compaction(lake):
    table = lake.raw(SUMMARIES)
    source_file = write_raw_files(
        lake, make_raw_file(SUMMARIES, "2025-01-05", [summary(1), summary(2)])
    )
    bad_batch = [summary(2, distance=-1), summary(1, distance=-1)]
    for batch in ([summary(1)], bad_batch, bad_batch * 2):
        land(lake, SUMMARIES, batch)
    table.fold_ledger(0)
    roll_back(lake, SUMMARIES, to=2)
    ownership_rows = collect_sorted_rows(
        table.holdings(), "activity_id", "is_owned", "version"
    )
    assert ownership_rows == [(1, True, 0), (2, False, None)]
    source_file.unlink()
    assert rebuild(lake, ["activities"]) == {"activities": 1}


def test_rolled_back_recording_can_be_replaced(lake):
    land(lake, RECORDINGS, [summary(1)], [], [make_download(1, 1, b"an error page")])
    assert main(["--root", lake.root, "rollback", RECORDINGS, "--to", "0"]) == 0
    assert (
        land(
            lake,
            RECORDINGS,
            [summary(1)],
            [],
            [make_download(2, 1, make_recording(90))],
        )
        == 1
    )
    assert collect_sorted_rows(lake.raw(RECORDINGS).read(), "content") == [
        (make_recording(90),)
    ]
    assert main(["--root", lake.root, "history", RECORDINGS]) == 0


def test_cannot_roll_back_past_compaction_or_vacuum(lake):
    table = lake.raw(SUMMARIES)
    write_raw_files(lake, make_raw_file(SUMMARIES, "2025-01-05", [summary(1)]))
    for distance in (1, 2):
        land(lake, SUMMARIES, [summary(1, distance=distance)])
    with pytest.raises(ValueError, match="followed the files"):
        roll_back(lake, SUMMARIES, to=0)
    table.vacuum()
    for invalid_landing in (2, 4):
        with pytest.raises(ValueError, match="landings 3 to 3"):
            roll_back(lake, SUMMARIES, to=invalid_landing)
    assert (
        roll_back(lake, SUMMARIES, to=3) == RollbackCounts(0, 0)
        and table.landings() == 3
    )
