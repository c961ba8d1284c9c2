"""Tests for partitioned tables, file trees and scratch directories."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when

from stridelake.schemas import DATE, INT, LONG, struct_of
from stridelake.scratch import ScratchDirectory
from stridelake.sources import partitioned
from stridelake.sources import tree as trees
from stridelake.sources.export import write_tree
from stridelake.sources.partitioned import DayTable, MonthTable
from stridelake.sources.runs import RunLog
from stridelake.sources.tree import FileTree, select_raw_files
from tests.builders import list_data_files, make_df, local_path
from tests.compare import assert_rows

MONTHLY_SCHEMA = struct_of(value=LONG, year=INT, month=INT)
ROWS = [(1, 2025, 1), (2, 2025, 1), (3, 2026, 12), (4, None, None)]


@pytest.fixture
def table(spark, tmp_path):
    table = MonthTable(
        spark, str(tmp_path / "my table"), MONTHLY_SCHEMA, sort_by=["value"]
    )
    assert table.replace(make_df(spark, MONTHLY_SCHEMA, ROWS)) == 4
    return table


@pytest.fixture
def scratch(spark):
    with ScratchDirectory(spark, "test") as scratch:
        yield scratch


def test_month_partitions_are_zero_padded_and_read_as_integers(table):
    assert {("2025", "01"), ("2026", "12")} < table.partitions()
    assert_rows(table.read(), ROWS)
    assert_rows(table.read([("2026", "12"), ("1999", "01")]), [ROWS[2]])


def test_replace_removes_all_existing_data_files(spark, table):
    old_files = list_data_files(table)
    table.replace(make_df(spark, MONTHLY_SCHEMA, [(5, 2025, 1)]))
    assert_rows(table.read(), [(5, 2025, 1)])
    assert not old_files.keys() & list_data_files(table).keys()
    assert table.replace(table.read().limit(0)) == 0
    assert (list_data_files(table), table.read().schema.names) == (
        {},
        MONTHLY_SCHEMA.names,
    )


def test_unpadded_month_partitions_are_read_and_replaced(spark, tmp_path):
    make_df(spark, MONTHLY_SCHEMA, ROWS).write.partitionBy("year", "month").parquet(
        str(tmp_path / "t")
    )
    table = MonthTable(spark, str(tmp_path / "t"), MONTHLY_SCHEMA)
    table.replace(table.read())
    assert_rows(table.read(), ROWS)
    assert ("2025", "1") not in table.partitions()


def test_failed_write_leaves_data_files_unchanged(table):
    files_before = list_data_files(table)
    failing_expr = when(col("value") == 3, raise_error("no threes")).otherwise(0)
    with pytest.raises(Exception, match="no threes"):
        table.replace(table.read().withColumn("value", failing_expr))
    assert list_data_files(table) == files_before


@pytest.mark.parametrize(
    "step", ["publish_json", "_overwrite_with_nothing", "touch", "move_data"]
)
def test_swap_is_atomic_when_interrupted_at_any_step(spark, table, monkeypatch, step):
    patch_target = MonthTable if step.startswith("_") else partitioned
    original_step = getattr(patch_target, step)
    new_rows = [(7, 2024, 6), (8, 2025, 1)]

    def interrupt_step(*args):
        if step == "_overwrite_with_nothing":
            original_step(*args)
        if step == "move_data":
            source, target = (local_path(f"{folder}/year=2024") for folder in args[1:])
            source.rename(target)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(patch_target, step, interrupt_step)
        table.replace(make_df(spark, MONTHLY_SCHEMA, new_rows))
    expected_rows = ROWS if step == "publish_json" else new_rows
    assert_rows(table.read(), expected_rows)
    assert table.partitions() == table.partitions_of(
        make_df(spark, MONTHLY_SCHEMA, expected_rows)
    )

    january_partitions = [("2025", "01")]
    table.replace_partitions(table.read(january_partitions), january_partitions)
    assert_rows(spark.read.parquet(table.path), expected_rows)


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    with pytest.raises(FileExistsError), table.swap(table.partitions()):
        table.replace(make_df(spark, MONTHLY_SCHEMA, ROWS[:1]))
    assert_rows(table.read(), ROWS[:1])


def test_run_log_compacts_runs_and_overwrites_retried_run(spark, tmp_path):
    schema = struct_of(value=LONG)
    run_log = RunLog(
        spark, str(tmp_path), schema, DataFrame.distinct, ["value"], fan_in=2
    )
    run_log.write(1, make_df(spark, schema, [(99,)]))
    for run_id in range(1, 7):
        run_log.write(run_id, make_df(spark, schema, [(0,), (run_id,)]))
        assert run_log.last() == run_id
    assert_rows(run_log.read(6), zip([0, 0, 1, 2, 3, 4, 5, 6]))
    assert {path.split("/")[-2] for path in run_log.read(6).inputFiles()} == {
        "run-4",
        "run-6",
    }


def test_replace_partitions_preserves_other_partitions(spark, table):
    other_files = {
        name: mtime
        for name, mtime in list_data_files(table).items()
        if "year=202" not in name
    }
    months = [("2025", "01"), ("2026", "12")]
    table.replace_partitions(make_df(spark, MONTHLY_SCHEMA, [(9, 2025, 1)]), months)
    assert_rows(table.read(), [(9, 2025, 1), ROWS[3]])
    assert other_files.items() < list_data_files(table).items()


def test_day_table_reads_only_requested_partitions(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "days"), struct_of(day=DATE, value=LONG))
    rows = [(date(2025, 1, 5), 1), (date(2025, 1, 6), 2), (date(999, 2, 1), 3)]
    assert table.append(make_df(spark, table.schema, rows)) == 3
    assert_rows(
        table.read(table.partitions_of(make_df(spark, table.schema, rows[1:]))),
        rows[1:],
    )
    assert table.read([]).isEmpty()


def test_missing_ok_skips_files_deleted_after_listing(spark, tmp_path, scratch):
    root = str(tmp_path)
    paths = [f"bronze/fit/year=2025/month=01/day=05/{n}.zip" for n in (1, 2)]
    write_tree(
        make_df(spark, "path string, content binary", [(path, b"x") for path in paths]),
        root,
    )
    (tmp_path / paths[0]).unlink()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        FileTree(root, scratch).open(paths)
    remaining_files = FileTree(root, scratch).open(paths, missing_ok=True)
    assert_rows(remaining_files.contents().select("path"), [(paths[1],)])


@pytest.mark.parametrize(
    "names", [["1 [a]{b}*?%20.zip", "_2.zip", "3.zip"], [".4 [a].zip"]]
)
def test_opens_files_with_special_characters_in_names(spark, tmp_path, scratch, names):
    root = str(tmp_path)
    paths = [f"bronze/fit/year=2025/month=01/day=05/{name}" for name in names]
    files = list(zip(paths, [b"one", b"two", b""]))
    write_tree(make_df(spark, "path string, content binary", files), root)
    assert_rows(FileTree(root, scratch).open(paths).contents(), files)


def test_file_tree_round_trips_empty_files_and_special_names(
    spark, tmp_path, scratch, mounted
):
    folder = "bronze/fit/year=2025/month=01/day=05"
    files = [
        (f"accounts/7/{folder}/1 (1)%20.zip", 7, b"\0\xff"),
        (f"accounts/7/{folder}/_2.zip", 7, b""),
        (f"accounts/7/{folder}/.5.zip", 7, b"hidden"),
        (f"accounts/7/{folder}/6.zip", 7, b""),
        (f"accounts/7/{folder}/é +%41.zip", 7, b""),
        (f"accounts/7/{folder}/_metadata.zip", 7, b"indexed but not read"),
        (f"accounts/7/{folder}/_a=b.zip", 7, b"not hidden"),
        (f"{folder}/3.zip", 0, b"own"),
    ]
    ignored_files = [(f"{folder}/4.zip.tmp", 0, b""), ("accounts/notes.txt", 0, b"")]
    files_df = make_df(
        spark, "path string, account_id long, content binary", files + ignored_files
    )
    assert write_tree(files_df, str(tmp_path)) == 10
    result_df = select_raw_files(
        FileTree(mounted, scratch).category("fit").contents(), "fit"
    )
    assert_rows(
        result_df,
        [(path, account, date(2025, 1, 5), data) for path, account, data in files],
    )
    assert FileTree(str(tmp_path / "absent"), scratch).category("fit").listing.isEmpty()


@pytest.mark.parametrize(("batch_files", "loaded"), [(9, [7, 1]), (4, [4, 3, 1])])
def test_files_are_listed_once_in_bounded_batches(
    spark, tmp_path, scratch, monkeypatch, batch_files, loaded
):
    paths = [*(f"crowded/{name}" for name in range(6)), "small/a", "small/_old/b"]
    write_tree(
        make_df(spark, "path string, content string", zip(paths, paths)), str(tmp_path)
    )
    original_load = trees._binary_files
    batch_sizes = []

    def load_and_record_batch_size(*args):
        files_df = original_load(*args)
        batch_sizes.append(len(files_df.inputFiles()))
        return files_df

    monkeypatch.setattr(trees, "_binary_files", load_and_record_batch_size)
    matched_files = FileTree(str(tmp_path), scratch, batch_files).find(
        ["crowded", "small"]
    )
    assert batch_sizes == loaded
    assert_rows(matched_files.contents(), [(path, path.encode()) for path in paths])
    assert max(batch_sizes) <= batch_files


def test_write_tree_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="out of the tree"):
        write_tree(
            make_df(spark, "path string, content string", [("../x", "")]),
            str(tmp_path / "t"),
        )
    assert not (tmp_path / "x").exists()


def test_json_files_are_read_recursively_without_python_workers(
    spark, tmp_path, scratch, capsys
):
    root = str(tmp_path / "odd [name]")
    folder = "accounts/7/bronze/activities"
    standard_path = "year=2025/month=01/day=05.json"
    day_by_path = {
        standard_path: date(2025, 1, 5),
        "top.json": None,
        f"import/old/{standard_path}": None,
    }
    files = [(f"{folder}/{name}", "[]") for name in day_by_path]
    write_tree(make_df(spark, "path string, content string", files), root)
    listing_df, read_contents = FileTree(root, scratch).category("activities")
    assert_rows(listing_df.select("path", "size"), [(path, 2) for path, _ in files])
    result_df = select_raw_files(read_contents(), "activities")
    assert_rows(
        result_df,
        [(f"{folder}/{name}", 7, day, "[]") for name, day in day_by_path.items()],
    )
    result_df.explain()
    assert "InArrow" not in capsys.readouterr().out


def test_scratch_uses_checkpoint_dir_and_is_removed_on_exit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with ScratchDirectory(session, "test") as scratch:
        scratch_dir = local_path(scratch.path)
        assert scratch_dir.parent == tmp_path
        df = session.range(3)
        for _ in range(3):
            df = scratch.materialize(df.union(df), slot="loop")
        assert (df.count(), len(list(scratch_dir.iterdir()))) == (24, 1)
    assert not scratch_dir.exists()


def test_versioned_table_merges_on_read_and_compacts_after_max_writes(spark, lake):
    schema = struct_of(key=LONG, version=LONG)
    table = replace(
        lake.versioned(f"{lake.root}/t", schema, ["key"], ["version"]), max_writes=2
    )
    table.write(make_df(spark, schema, [(key, 5) for key in range(20)]))
    initial_files = list_data_files(table.stored)
    table.write(make_df(spark, schema, [(1, 7)]))
    assert initial_files.items() < list_data_files(table.stored).items()

    ((bucket,),) = table.write(make_df(spark, schema, [(1, 6), (1, 7)]))
    assert_rows(table.read(), [(key, 7 if key == 1 else 5) for key in range(20)])
    assert table.stored.read().count() == 20
    rewritten_files = initial_files.items() - list_data_files(table.stored).items()
    assert {name.split("/")[0] for name, _ in rewritten_files} == {f"bucket={bucket}"}
