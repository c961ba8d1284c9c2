"""Tests that ledger compaction and legacy raw table upgrades preserve the data that jobs read."""

import shutil

import pytest

from stridelake.cli import main
from stridelake.lake import Lake
from stridelake.plans.compaction import compact, upgrade
from stridelake.schemas import SUMMARIES
from stridelake.sources.partitioned import MonthTable
from tests.builders import local_path, write_raw_files, make_raw_file, summary
from tests.compare import collect_sorted_rows
from tests.test_ingest import land


def test_ledger_compaction_keeps_latest_claim_per_active_record(lake):
    write_raw_files(
        lake,
        make_raw_file(SUMMARIES, "2025-01-05", [summary(1), summary(2), summary(3)]),
    )
    land(lake, SUMMARIES, [summary(1), summary(2)])
    land(lake, SUMMARIES, [summary(1), summary(2), summary(1), summary(2, distance=5)])
    table = lake.raw(SUMMARIES)
    holdings_before = collect_sorted_rows(table.holdings())
    assert collect_sorted_rows(table.claims.read(), "activity_id") == [(1,), (1,), (2,)]
    assert [table.fold_ledger(max_writes) for max_writes in (2, 1, 1)] == [0, 1, 0]
    assert collect_sorted_rows(table.claims.read(), "activity_id") == [(1,)]
    assert collect_sorted_rows(table.holdings()) == holdings_before


def test_upgrade_preserves_records_without_restoring_deleted_ones(
    spark, lake, tmp_path
):
    def copy_lake(name, *exclude_patterns):
        ignore_fn = shutil.ignore_patterns("_swaps", *exclude_patterns)
        copy_path = shutil.copytree(
            local_path(lake.root), tmp_path / name, ignore=ignore_fn
        )
        return Lake(spark, str(copy_path))

    write_raw_files(
        lake,
        make_raw_file(
            SUMMARIES, "2025-01-05", [summary(1), summary(1), summary(2), {}]
        ),
    )
    land(lake, SUMMARIES, [summary(2, distance=5), summary(3)])
    records_df = lake.raw(SUMMARIES).read().drop("landing")
    legacy_lake = copy_lake("older", "raw", "changes", "manifests")
    manifest_df = spark.read.parquet(f"{lake.root}/manifests/{SUMMARIES}").selectExpr(
        "path", "size", "modified_ms * 1000000 + 999 AS modified_ns", "year", "month"
    )
    MonthTable(
        spark, f"{legacy_lake.root}/manifests/{SUMMARIES}", manifest_df.schema
    ).append(manifest_df)
    table = legacy_lake.raw(SUMMARIES)
    table.stored.append(records_df)
    with pytest.raises(ValueError, match="needs an upgrade"):
        table.landings()
    assert main(["--root", legacy_lake.root, "upgrade"]) == 0
    assert not any(compact(legacy_lake).values()) and not any(
        upgrade(legacy_lake).values()
    )
    assert collect_sorted_rows(table.read().drop("landing")) == collect_sorted_rows(
        records_df
    )
    assert table.landings() == 1

    with pytest.raises(ValueError, match="restore its _swaps"):
        upgrade(copy_lake("incomplete"))
