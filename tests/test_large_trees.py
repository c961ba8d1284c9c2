"""Tests for large file trees, whose listings must stay off the driver. All trees are synthetic."""

import json
import os
import random
from functools import partial

import pytest

from stridelake.filesystem import mounted_path
from stridelake.lake import Lake
from stridelake.plans import compaction
from stridelake.plans.compaction import compact
from stridelake.plans.ingest import ingest
from stridelake.plans.lineage import Lineage
from stridelake.plans.rebuild import build_from_files, rebuild, refresh
from stridelake.plans.retirement import plan_retirement
from stridelake.plans.verification import repair
from stridelake.schemas import RECORDINGS, SUMMARIES
from stridelake.scratch import ScratchDirectory
from stridelake.session import session_defaults
from stridelake.sources import tree as trees
from stridelake.sources.mounted import MountedFolder
from stridelake.sources.tree import FileTree
from tests.builders import (
    make_df,
    logs,
    write_raw_files,
    make_raw_file,
    make_recording,
    summary,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.event_log import get_broadcast_columns, capture_tasks

IDS = range(1, 41)


@pytest.fixture
def scratch(spark):
    with ScratchDirectory(spark, "test") as scratch:
        yield scratch


@pytest.fixture
def crowded(spark, tmp_path, mounted, monkeypatch):
    """Return a lake with many accounts, each with a summary file only tasks may list or open."""
    write_files(tmp_path, make_summary_files(IDS))
    forbid_driver_file_listing(monkeypatch)
    return Lake(spark, mounted)


@pytest.fixture
def listed(monkeypatch):
    """Record the files Spark lists when the store is treated as unmounted and read in batches."""
    original_loader = trees._binary_files
    listed_paths = []

    def load_and_record(*args):
        files_df = original_loader(*args)
        listed_paths.extend(files_df.inputFiles())
        return files_df

    monkeypatch.setattr(trees, "_binary_files", load_and_record)
    monkeypatch.setattr(trees, "mounted_path", lambda *_: None)
    monkeypatch.setattr(compaction, "FileTree", partial(FileTree, batch_files=2))
    return listed_paths


def forbid_driver_file_listing(monkeypatch):
    for name in ("_binary_files", "children", "count_files", "paths_in"):
        monkeypatch.setattr(
            trees, name, lambda *_: pytest.fail("file names reach the driver")
        )


def write_files(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)


def summary_path(account_id):
    return f"accounts/{account_id}/bronze/activities/year=2025/month=01/day=05.json"


def make_summary_files(account_ids, distance=1.0):
    fields = {"startTimeLocal": "2025-01-05 08:00:00", "distance": distance}
    return {
        summary_path(n): json.dumps([{"activityId": n, **fields}]).encode()
        for n in account_ids
    }


def write_large_summaries(root):
    """Write summaries with long, incompressible notes and return their total size in bytes."""
    notes = {n: random.Random(n).randbytes(50_000).hex() for n in IDS}
    files = {
        summary_path(n): json.dumps([{"activityId": n, "note": notes[n]}]).encode()
        for n in IDS
    }
    write_files(root, files)
    return sum(map(len, files.values()))


def test_distributed_listing_matches_spark_listing(
    tmp_path, scratch, mounted, monkeypatch
):
    names = [
        "1 [a]{b}*?%20",
        "_2",
        ".3",
        "é +%41",
        "_old/4",
        "a/b/c/d/5",
        "6.zip/7",
        *IDS,
    ]
    files = {f"accounts/7/bronze/fit/x{name}.zip": b"" for name in names[:5]}
    files |= {
        f"accounts/8/bronze/fit/{name}.zip": b"\0\xff" for name in names if name != 6
    }
    files["bronze/fit/9.zip"] = b"own"
    ignored_paths = [
        "bronze/fit/9.zip.tmp",
        "accounts/notes.zip",
        "accounts/7/bronze/other/1.zip",
    ]
    write_files(
        tmp_path / "odd [name] é%41", files | dict.fromkeys(ignored_paths, b"x")
    )
    root = f"{mounted}/odd [name] é%41"
    with monkeypatch.context() as patch:
        patch.setattr(trees, "mounted_path", lambda *_: None)
        spark_listing = collect_sorted_rows(
            FileTree(root, scratch).category("fit").listing
        )

    forbid_driver_file_listing(monkeypatch)
    discovered_files = FileTree(root, scratch).category("fit")
    assert_rows(discovered_files.listing, spark_listing)
    assert_rows(discovered_files.contents(), list(files.items()))


def test_walks_large_directory_in_multiple_passes(tmp_path, scratch):
    files = {f"{folder}/{n}": b"x" for folder in ("flat", "a/b/c/d/e") for n in IDS}
    write_files(tmp_path, files | {"flat/.1.crc": b"x"})
    listing_df = MountedFolder(str(tmp_path), scratch, reach=4).walk(
        lambda _: ["", "absent"], ""
    )
    assert_rows(listing_df.select("path", "size"), [(path, 1) for path in files])


def test_read_partition_count_rounds_up_to_multiple_of_cores(spark, tmp_path, scratch):
    cores = spark.sparkContext.defaultParallelism
    write_files(tmp_path, {str(n): b"" for n in range(32 * cores + 1)})
    listing_df = spark.range(32 * cores + 1).selectExpr(
        "string(id) AS path", "1048576L AS size"
    )
    contents_df = MountedFolder(str(tmp_path), scratch).read(listing_df)
    assert contents_df.rdd.getNumPartitions() == 2 * cores


def test_root_spanning_multiple_stores_is_not_treated_as_single_mount(spark, tmp_path):
    links = {"data": tmp_path, "data/lake/accounts": tmp_path / "elsewhere"}
    write_files(tmp_path, dict.fromkeys(["lake/1", "plain/1", "elsewhere/1"], b""))
    settings = {
        f"fs.viewfs.mounttable.nested.link./{mount_point}": target.as_uri()
        for mount_point, target in links.items()
    }
    with session_defaults(spark, settings):
        assert mounted_path(spark, "viewfs://nested/data/plain") == str(
            tmp_path / "plain"
        )
        assert mounted_path(spark, "viewfs://nested/data/lake") is None


def test_batched_rebuild_lists_each_file_once(lake, tmp_path, listed):
    recordings = {
        "1.zip": make_recording(90),
        "2.zip": b"",
        "_old/3.zip": make_recording(91),
    }
    files = {
        f"accounts/1/bronze/fit/{name}": content for name, content in recordings.items()
    }
    write_files(tmp_path / "lake", files | make_summary_files(IDS[:3]))
    assert rebuild(lake) == {"activities": 3, "fit_records": 2, "activity_metrics": 0}
    assert_rows(
        lake.quarantined("recordings").select("path"),
        [("accounts/1/bronze/fit/2.zip",)],
    )
    assert len(listed) == len(set(listed)) == 6


def test_initial_batched_compaction_lists_each_file_once(lake, tmp_path, listed):
    write_files(tmp_path / "lake", make_summary_files(IDS[:3]))
    assert compact(lake, [SUMMARIES]) == {SUMMARIES: 3}
    assert len(listed) == len(set(listed)) == 3


def test_large_file_list_is_read_on_executors(spark, crowded):
    paths = [summary_path(n) for n in [*IDS[1:], 2]]
    result = build_from_files(
        crowded, "activities", make_df(spark, "path string", zip(paths))
    )
    assert_rows(result.rows.select("activity_id"), list(zip(IDS[1:])))
    with pytest.raises(FileNotFoundError, match="3 listed files are missing"):
        build_from_files(
            crowded, "activities", [*paths, "no.json", "accounts", f"./{paths[0]}"]
        )


def test_compaction_copies_only_changed_files(tmp_path, crowded):
    assert compact(crowded, [SUMMARIES]) == {SUMMARIES: len(IDS)}
    write_files(tmp_path, make_summary_files(IDS[3:], distance=2.0))
    for account_id in IDS:
        os.utime(tmp_path / summary_path(account_id), (1, 1))
    assert compact(crowded, [SUMMARIES]) == {SUMMARIES: len(IDS[3:])}
    assert crowded.raw(SUMMARIES).read().count() == len(IDS)


def test_compaction_does_not_broadcast_file_listing(spark, tmp_path, crowded):
    (log_dir := tmp_path / "log").mkdir()
    with capture_tasks(spark, log_dir):
        assert compact(crowded, [SUMMARIES]) == {SUMMARIES: len(IDS)}
    (events,) = (path.read_text() for path in log_dir.glob("[!.]*"))
    assert events.count("SortMergeJoin") and not events.count("BroadcastExchange")


def test_ingest_does_not_broadcast_stored_records(spark, lake, tmp_path):
    write_raw_files(
        lake,
        make_raw_file(SUMMARIES, "2025-01-05", [summary(1), summary(1), summary(2)]),
    )
    write_raw_files(
        lake, make_raw_file(RECORDINGS, "2025-01-05", make_recording(90), "/1.zip")
    )
    service_logs = logs(spark, [summary(1), summary(2, distance=5)])
    categories = [SUMMARIES, RECORDINGS]
    (log_dir := tmp_path / "log").mkdir()
    with capture_tasks(spark, log_dir):
        ingest(lake, service_logs, "2025-01-05", "2025-01-05", categories)
        stored_rows = [
            collect_sorted_rows(
                lake.raw(category).holdings(), "activity_id", "is_owned"
            )
            for category in categories
        ]
    assert stored_rows == [[(1, True), (2, True)], [(1, True)]]
    assert not get_broadcast_columns(log_dir) & {"path", "digest", "address", "last"}


def test_retirement_plan_covers_every_file(crowded, scratch):
    plan_df = plan_retirement(crowded, scratch, [SUMMARIES])
    assert_rows(
        plan_df.select("path", "records_at_risk"), [(summary_path(n), 1) for n in IDS]
    )


def test_retirement_plan_writes_one_working_copy_of_files(
    spark, tmp_path, crowded, scratch
):
    total_bytes = write_large_summaries(tmp_path)
    with capture_tasks(spark, tmp_path) as tasks:
        assert plan_retirement(crowded, scratch, [SUMMARIES]).count() == len(IDS)
    # The upper bound allows for a second copy, written to the raw table.
    assert total_bytes < sum(task.written_bytes for task in tasks) < 2.5 * total_bytes


def test_rebuild_does_not_broadcast_deleted_file_paths(spark, tmp_path, crowded):
    ingest(crowded, logs(spark, [summary(1, distance=1.0)]), "2025-01-05", "2025-01-05")
    for account_id in IDS:
        (tmp_path / summary_path(account_id)).unlink()
    (log_dir := tmp_path / "log").mkdir()
    with capture_tasks(spark, log_dir):
        assert rebuild(crowded, ["activities"]) == {"activities": 1}
    assert not get_broadcast_columns(log_dir) & {"path", "address"}


def test_repair_restores_lost_records_from_many_files(crowded):
    compact(crowded, [SUMMARIES])
    stored_table = crowded.raw(SUMMARIES).stored
    with stored_table.swap(stored_table.partitions()) as staging:
        staging.note.update(stored_table.note())
    repair(crowded, categories=[SUMMARIES])
    assert_rows(crowded.raw(SUMMARIES).read().select("activity_id"), list(zip(IDS)))


def test_refresh_loads_many_new_files(tmp_path, crowded):
    rebuild(crowded, ["activities"])
    write_files(tmp_path, make_summary_files(range(100, 150)))
    assert_rows(
        refresh(crowded, "activities").select("rows_added", "row_count"), [(50, 90)]
    )


def test_rebuild_records_lineage_for_every_file(crowded):
    assert rebuild(crowded, ["activities"]) == {"activities": len(IDS)}
    assert_rows(
        Lineage(crowded, "activities").trace(),
        [(summary_path(n), n, 2025, 1) for n in IDS],
    )


def test_lineage_trace_does_not_broadcast_activities(spark, tmp_path, crowded):
    rebuild(crowded, ["activities"])
    (log_dir := tmp_path / "log").mkdir()
    with capture_tasks(spark, log_dir):
        lineage_df = Lineage(crowded, "activities").trace()
        assert_rows(lineage_df, [(summary_path(n), n, 2025, 1) for n in IDS])
    assert not get_broadcast_columns(log_dir)


def test_many_empty_recordings_are_all_quarantined(tmp_path, crowded):
    paths = [f"accounts/{n}/bronze/fit/imported/{n}.zip" for n in IDS]
    write_files(tmp_path, dict.fromkeys(paths, b""))
    assert rebuild(crowded, ["fit_records"]) == {"fit_records": 0}
    assert_rows(crowded.quarantined("recordings").select("path"), list(zip(paths)))


def test_rebuild_discovers_many_files_outside_partition_layout(tmp_path, crowded):
    files = make_summary_files(range(100, 150))
    write_files(
        tmp_path, {path.replace("year=", "import/old/"): files[path] for path in files}
    )
    assert rebuild(crowded, ["activities"]) == {"activities": 90}


def test_one_malformed_file_fails_rebuild_and_preserves_existing_table(
    tmp_path, crowded
):
    rebuild(crowded, ["activities"])
    write_files(tmp_path, {summary_path(99): b'[{"activityId": 99, "'})
    with pytest.raises(Exception, match="malformed JSON array"):
        rebuild(crowded, ["activities"])
    assert crowded.typed("activities").read().count() == len(IDS)
