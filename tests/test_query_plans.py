"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
)

from stridelake import schemas
from stridelake.analytics import reports
from stridelake.analytics.starts import find_shared_activities
from stridelake.operators.similar_sets import SetIndex
from stridelake.plans import transforms
from stridelake.plans.rebuild import rebuild
from stridelake.queries import recordings
from stridelake.queries.reports import long_runs_in_month
from stridelake.sources.datasets import load, load_files
from tests.builders import (
    NOON,
    make_detail_document,
    make_df,
    write_raw_files,
    make_raw_file,
)
from tests.compare import collect_sorted_rows
from tests.event_log import capture_tasks
from tests.odd_dataset import TIME_AND_HEART_RATE_KEYS


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_month_query_uses_partition_pruning(spark, odd_folder, plan_of):
    plan = plan_of(long_runs_in_month(spark, odd_folder))
    assert re.search(r"PartitionFilters:.*year#\d+ = 2024.*month#\d+ = 3", plan)
    assert "EqualTo(activity_type,running)" in plan


@pytest.mark.parametrize(
    ("category", "schema", "transform"),
    [
        (schemas.SUMMARIES, schemas.SUMMARY_JSON_SCHEMA, transforms.typed_activities),
        (schemas.DETAILS, schemas.DETAIL_JSON_SCHEMA, transforms.typed_metrics),
    ],
)
def test_json_is_parsed_once_in_the_jvm(
    spark, odd_folder, plan_of, category, schema, transform
):
    files_df = load_files(spark, odd_folder, category)
    plan = plan_of(transform(transforms.parse_files(files_df, schema)))
    assert plan.count("from_json(") == plan.count("partitioning(") == 1
    assert "row_number(), 1, Partial" in plan or category == schemas.DETAILS
    assert not re.search("Python|InArrow|InPandas", plan)


def test_metrics_rebuild_shuffles_samples_once(spark, lake, tmp_path):
    samples = [(1000 * i, 100) for i in range(5000)]
    write_raw_files(
        lake,
        make_raw_file(
            schemas.DETAILS,
            "2025-01-05",
            [make_detail_document(1, TIME_AND_HEART_RATE_KEYS, *samples)],
        ),
    )
    with capture_tasks(spark, tmp_path) as tasks:
        assert rebuild(lake, ["activity_metrics"]) == {"activity_metrics": 5000}
    assert 5000 <= sum(task.shuffled_rows for task in tasks) < 5100


def test_rebuild_reads_metric_descriptors_in_one_query(spark, lake, tmp_path):
    document = make_detail_document(
        1, [*TIME_AND_HEART_RATE_KEYS, "directMood"], (0, 100, 3)
    )
    write_raw_files(lake, make_raw_file(schemas.DETAILS, "2025-01-05", [document]))
    (log_dir := tmp_path / "log").mkdir()
    with capture_tasks(spark, log_dir):
        rebuild(lake, ["activity_metrics"])
    assert collect_sorted_rows(lake.typed("activity_metrics").read(), "heart_rate") == [
        (100,)
    ]
    assert collect_sorted_rows(
        lake.quarantined("unknown_metric_keys"), "metric_key"
    ) == [("directMood",)]
    (events,) = (path.read_text().splitlines() for path in log_dir.glob("[!.]*"))
    assert (
        sum("SQLExecutionStart" in e and "metricDescriptors" in e for e in events) == 1
    )


def assert_balanced_across_tasks(spark, tmp_path, pairs_df, num_items):
    """Assert that all pairs are generated and each task produces less than a third of them."""
    observation = Observation()
    with capture_tasks(spark, tmp_path) as tasks:
        pairs_df.observe(observation, count("*").alias("n")).write.format("noop").mode(
            "append"
        ).save()
    assert observation.get["n"] == num_items * (num_items - 1) // 2
    row_counts_by_stage = defaultdict(list)
    for task in tasks:
        row_counts_by_stage[task.stage].append(task.most_rows)
    large_stages = [
        counts
        for counts in row_counts_by_stage.values()
        if sum(counts) >= observation.get["n"]
    ]
    assert large_stages and all(
        max(counts) < sum(counts) / 3 for counts in large_stages
    )


def test_identical_route_pairs_are_balanced_across_tasks(spark, tmp_path):
    members_df = spark.range(3000).withColumn("item", explode(lit([1, 2, 3])))
    assert_balanced_across_tasks(
        spark, tmp_path, SetIndex.build(members_df, Fraction(4, 5)).pairs(), 3000
    )


def test_similar_routes_are_grouped_without_generating_all_pairs(spark, tmp_path):
    # All routes share nine cells. A third are identical, and the rest each have one unique cell.
    cells = array_append(sequence(lit(1), lit(9)).cast("array<long>"), col("stray"))
    routes_df = spark.range(3000).withColumn("stray", greatest("id", lit(1000)))
    with capture_tasks(spark, tmp_path) as tasks:
        index = SetIndex.build(
            routes_df.withColumn("item", explode(cells)), Fraction(4, 5)
        )
        assert (
            collect_sorted_rows(index.groups(), "group_id", "group_size")
            == [(0, 3000)] * 3000
        )
    assert max(task.most_rows for task in tasks) <= 20 * 3000


def test_mass_start_pairs_are_balanced_across_tasks(spark, tmp_path):
    start = dict(start_time_utc=NOON, start_lat=48.0, start_lon=11.0)
    rows = [dict(activity_id=i, account_id=i, **start) for i in range(3000)]
    assert_balanced_across_tasks(
        spark,
        tmp_path,
        find_shared_activities(make_df(spark, schemas.ACTIVITIES_SCHEMA, rows)),
        3000,
    )


@pytest.mark.parametrize(
    "query",
    [
        recordings.best_efforts,
        recordings.metrics_asof_fit,
        recordings.position_spikes,
        recordings.power_curve,
        recordings.resample_heart_rate,
        recordings.rolling_heart_rate,
        recordings.sensor_dropouts,
        recordings.time_in_heart_zones,
        recordings.track_geometry,
    ],
)
def test_windows_are_partitioned_by_chunk(spark, odd_folder, plan_of, query):
    plan = plan_of(query(spark, odd_folder))
    windows = re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan)
    assert windows and all("chunk" in window for window in windows)
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)
    assert not re.search("ReadSchema:.*cadence", plan)


def test_recording_aggregates_include_chunk_in_join_key(spark, odd_folder, plan_of):
    plan = plan_of(recordings.aerobic_decoupling(spark, odd_folder))
    assert re.search(r"Left keys \[2\]: \[activity_id#\w+, chunk#", plan)


def test_paginated_ranking_avoids_global_sort(spark, odd_folder, plan_of):
    activities_df = load(spark, odd_folder, "activities")
    page_df = reports.longest_activities(activities_df, limit=3, offset=4)
    assert "TakeOrderedAndProject" in plan_of(
        page_df
    ) and "rangepartitioning" not in plan_of(page_df)
    assert (
        sorted(collect_sorted_rows(page_df))
        == sorted(collect_sorted_rows(reports.longest_activities(activities_df)))[4:7]
    )
