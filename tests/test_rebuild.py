"""Tests for rebuilding tables from small directory trees. The corrupt files are synthetic."""

import json
from datetime import date, datetime

import pytest

from stridelake.plans.compaction import compact
from stridelake.plans.ingest import ingest
from stridelake.plans.rebuild import build_from_files, rebuild, refresh
from stridelake.schemas import (
    DETAILS,
    RECORDINGS,
    SOURCE_CATEGORY_BY_TABLE,
    SUMMARIES,
    TYPED_TABLE_SCHEMAS,
)
from tests.builders import (
    make_archive,
    list_data_files,
    make_detail_document,
    make_download,
    logs,
    write_raw_files,
    make_raw_file,
    make_recording,
    make_response,
    summary,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.odd_dataset import TIME_AND_HEART_RATE_KEYS

FEBRUARY = "2025-02-01 00:30:00"


def test_rebuild_without_input_yields_empty_tables_with_schema(lake):
    assert rebuild(lake) == dict.fromkeys(TYPED_TABLE_SCHEMAS, 0)
    for name, schema in TYPED_TABLE_SCHEMAS.items():
        assert lake.typed(name).read().schema == schema


def test_superseded_record_is_restored_when_later_file_is_deleted(lake):
    table = lake.typed("activities")
    earlier_file = write_raw_files(
        lake, make_raw_file(SUMMARIES, "2025-01-05", [summary(1, distance=5000)])
    )
    updated_summary = summary(1, FEBRUARY, startTimeGMT="2025-01-31 22:30:00")
    later_file = write_raw_files(
        lake, make_raw_file(SUMMARIES, "2025-02-01", [updated_summary])
    )
    assert rebuild(lake, ["activities"]) == {"activities": 1}
    assert collect_sorted_rows(table.read(), "distance_m", "month") == [(None, 2)]

    later_file.unlink()
    rebuild(lake, ["activities"])
    assert collect_sorted_rows(table.read(), "distance_m") == [(5000,)]
    assert table.partitions() == {("2025", "01")}
    earlier_file.unlink()
    assert (rebuild(lake, ["activities"]), list_data_files(table)) == (
        {"activities": 0},
        {},
    )


def test_malformed_file_fails_rebuild_and_leaves_tables_unchanged(lake):
    write_raw_files(lake, make_raw_file(SUMMARIES, "2025-01-05", [summary(1)]))
    rebuild(lake, ["activities"])
    files_before = list_data_files(lake.typed("activities"))
    write_raw_files(
        lake, make_raw_file(RECORDINGS, "2025-01-05", make_recording(100), "/1.zip")
    )
    injection_json = '[{"activityId":1}]],"x":[[{"activityId":2}]'
    truncated_json = '[{"activityId": 2'
    non_numeric_json = '[{"distance": "far"}]'
    for content in [
        truncated_json,
        injection_json,
        "",
        "[][]",
        "{}",
        "[7]",
        non_numeric_json,
    ]:
        malformed_file = write_raw_files(
            lake, make_raw_file(SUMMARIES, "2025-01-06", content)
        )
        with pytest.raises(Exception, match=r"day=06\.json"):
            rebuild(lake)
        assert list_data_files(lake.typed("activities")) == files_before
        assert not lake.typed("fit_records").partitions()
    malformed_file.unlink()
    assert rebuild(lake, ["activities", "fit_records"]) == {
        "activities": 1,
        "fit_records": 1,
    }


def test_non_numeric_sample_value_fails_rebuild(lake):
    write_raw_files(
        lake,
        make_raw_file(
            DETAILS,
            "2025-01-05",
            [make_detail_document(1, TIME_AND_HEART_RATE_KEYS, (1000, "120"))],
        ),
    )
    with pytest.raises(Exception, match=r"day=05\.json"):
        rebuild(lake, ["activity_metrics"])


def test_rebuild_is_identical_after_compaction_and_quarantines_skipped_input(lake):
    detail_document = make_detail_document(
        1,
        [*TIME_AND_HEART_RATE_KEYS, "directMood", 7, True, {"a": 1}],
        (1452826800000.0, 145, 3),
    )
    write_raw_files(
        lake,
        make_raw_file(
            SUMMARIES,
            "2025-01-05",
            [summary(1, distance=0.1), summary(7.0, calories="2")],
        ),
        make_raw_file(DETAILS, "2025-01-05", [detail_document, {}]),
        make_raw_file(
            RECORDINGS,
            "2025-01-05",
            make_archive({"9.fit": make_recording(120, 121)}),
            "/1.zip",
        ),
        make_raw_file(RECORDINGS, "2025-01-06", make_recording(180), "/1.zip"),
        make_raw_file(RECORDINGS, "2025-01-06", b"not an archive", "/2.zip"),
    )
    assert rebuild(lake) == {"activities": 2, "fit_records": 2, "activity_metrics": 1}
    rows_from_files = {
        name: collect_sorted_rows(lake.typed(name).read())
        for name in TYPED_TABLE_SCHEMAS
    }
    assert [row[2] for row in rows_from_files["fit_records"]] == [180, 121]
    assert rows_from_files["activity_metrics"][0][1] == datetime(2016, 1, 15, 3)
    assert lake.typed("activity_metrics").partitions() == {("2016", "01")}

    compact(lake)
    rebuild(lake)
    assert {
        name: collect_sorted_rows(lake.typed(name).read())
        for name in TYPED_TABLE_SCHEMAS
    } == rows_from_files
    assert collect_sorted_rows(lake.quarantined("recordings"), "reason") == [
        ("bad_archive",)
    ]
    assert collect_sorted_rows(
        lake.quarantined("documents_without_id"), "position"
    ) == [(1,)]
    assert collect_sorted_rows(
        lake.quarantined("unknown_metric_keys"), "metric_key"
    ) == [("directMood",)]


def make_heart_rate_file(category, day, activity_id, heart_rate):
    """Build a raw file of the given category with one activity and one heart rate value."""
    if category == RECORDINGS:
        return make_raw_file(
            category, day, make_recording(heart_rate), f"/{activity_id}.zip"
        )
    detail_document = make_detail_document(
        activity_id, TIME_AND_HEART_RATE_KEYS, (0, heart_rate)
    )
    activity_summary = summary(activity_id, averageHR=heart_rate)
    return make_raw_file(
        category, day, [activity_summary if category == SUMMARIES else detail_document]
    )


def collect_heart_rates(df):
    return dict(
        collect_sorted_rows(
            df, "activity_id", "avg_hr" if "avg_hr" in df.columns else "heart_rate"
        )
    )


@pytest.mark.parametrize(("name", "category"), SOURCE_CATEGORY_BY_TABLE.items())
def test_rebuild_reflects_file_changes_and_preserves_ingested_records(
    spark, lake, name, category
):
    service_logs = logs(
        spark,
        [summary(1, averageHR=100)],
        [
            make_response(
                1, 1, make_detail_document(1, TIME_AND_HEART_RATE_KEYS, (0, 100))
            )
        ],
        [make_download(1, 1, make_recording(100))],
    )
    write_raw_files(
        lake,
        make_heart_rate_file(category, "2025-01-06", 2, 20),
        make_heart_rate_file(category, "2025-01-09", 5, 50),
    )
    file_to_delete = write_raw_files(
        lake, make_heart_rate_file(category, "2025-01-07", 3, 30)
    )
    ingest(lake, service_logs, date.min, date.max, [category])

    file_to_delete.unlink()
    updated_file = make_heart_rate_file(category, "2025-01-06", 2, 21)
    new_file = make_heart_rate_file(category, "2025-01-08", 4, 40)
    ingested_day_files = [
        make_heart_rate_file(category, "2025-01-05", 1, 10),
        make_heart_rate_file(category, "2025-01-05", 6, 60),
    ]
    if category != RECORDINGS:
        documents = [json.loads(file["content"])[0] for file in ingested_day_files]
        ingested_day_files = [make_raw_file(category, "2025-01-05", documents)]
    imported_file = make_heart_rate_file(category, "2025-01-05", 7, 70)
    imported_file["path"] = imported_file["path"].replace("year=", "old/year=")
    write_raw_files(lake, updated_file, new_file, imported_file, *ingested_day_files)

    expected = {1: 100, 2: 21, 4: 40, 5: 50, 6: 60, 7: 70}
    rebuild(lake, [name])
    assert collect_heart_rates(lake.typed(name).read()) == expected
    unchanged_files = {
        file
        for file in list_data_files(lake.raw(category)).items()
        if "01-09" in file[0]
    }
    assert compact(lake, [category]) == {category: 4}
    compacted_files = list_data_files(lake.raw(category))
    assert unchanged_files and unchanged_files < compacted_files.items()
    ingest(lake, service_logs, date.min, date.max, [category])
    rebuild(lake, [name])
    assert collect_heart_rates(lake.typed(name).read()) == expected
    assert list_data_files(lake.raw(category)) == compacted_files


@pytest.mark.parametrize(("name", "category"), SOURCE_CATEGORY_BY_TABLE.items())
def test_last_listed_file_takes_precedence(lake, name, category):
    files = [
        make_heart_rate_file(category, "2025-01-05", 1, 10),
        make_heart_rate_file(category, "2025-01-06", 1, 20),
    ]
    write_raw_files(lake, *files, make_heart_rate_file(category, "2025-01-07", 2, 30))
    paths = [file["path"] for file in files]
    assert collect_heart_rates(build_from_files(lake, name, paths).rows) == {1: 20}
    assert collect_heart_rates(build_from_files(lake, name, paths[::-1]).rows) == {
        1: 10
    }
    empty_df = build_from_files(lake, name, []).rows
    assert (empty_df.count(), empty_df.columns) == (0, TYPED_TABLE_SCHEMAS[name].names)
    assert not lake.typed(name).partitions()


def test_missing_json_file_raises_but_missing_recording_is_skipped(lake):
    empty_file = make_raw_file(RECORDINGS, "2025-01-05", b"", "/1.zip")
    write_raw_files(lake, empty_file)
    with pytest.raises(FileNotFoundError, match="gone.json"):
        build_from_files(lake, "activities", ["gone.json"])
    skipped_df = build_from_files(
        lake, "fit_records", ["2.zip", empty_file["path"]]
    ).skipped
    assert collect_sorted_rows(skipped_df, "path", "reason") == [
        ("2.zip", "missing"),
        (empty_file["path"], "bad_archive"),
    ]


def test_build_from_files_accepts_ordered_dataframe_of_arbitrary_paths(spark, lake):
    def make_paths_df(*paths):
        return spark.createDataFrame(list(enumerate(paths)), "place int, path string")

    standard_file = make_heart_rate_file(RECORDINGS, "2025-01-05", 1, 10)
    imported_file = make_heart_rate_file(RECORDINGS, "2025-01-06", 1, 20) | {
        "path": "_imports/1.zip"
    }
    write_raw_files(
        lake,
        standard_file,
        imported_file,
        make_heart_rate_file(RECORDINGS, "2025-01-07", 2, 30),
    )
    paths_df = make_paths_df(
        imported_file["path"], standard_file["path"], "3.zip", imported_file["path"]
    )
    result = build_from_files(lake, "fit_records", paths_df, ["place"])
    assert collect_heart_rates(result.rows) == {1: 20}
    assert collect_sorted_rows(result.skipped, "path", "reason") == [
        ("3.zip", "missing")
    ]
    assert build_from_files(lake, "activities", make_paths_df()).rows.isEmpty()
    with pytest.raises(FileNotFoundError, match="gone.json"):
        build_from_files(lake, "activities", make_paths_df("gone.json"))


def test_refreshing_samples_does_not_rewrite_unchanged_partitions(lake):
    write_raw_files(
        lake, make_raw_file(RECORDINGS, "2025-01-05", make_recording(100), "/1.zip")
    )
    rebuild(lake, ["fit_records"])
    january_files = list_data_files(lake.typed("fit_records"))
    write_raw_files(
        lake,
        make_raw_file(
            RECORDINGS,
            "2025-02-01",
            make_recording(90, start=datetime(2025, 2, 1)),
            "/2.zip",
        ),
    )
    assert collect_sorted_rows(refresh(lake, "fit_records"), "month", "rewritten") == [
        (1, False),
        (2, True),
    ]
    assert january_files.items() < list_data_files(lake.typed("fit_records")).items()


def test_refresh_rewrites_only_changed_partitions_and_drops_empty_ones(lake):
    table = lake.typed("activities")
    initial_summaries = [
        summary(1),
        summary(2, "2024-12-01 08:00:00"),
        summary(None, None, calories=1),
    ]
    write_raw_files(lake, make_raw_file(SUMMARIES, "2025-01-05", initial_summaries))
    rebuild(lake, ["activities"])
    december_files = {
        name: mtime
        for name, mtime in list_data_files(table).items()
        if "month=12" in name
    }
    write_raw_files(
        lake,
        make_raw_file(
            SUMMARIES, "2025-02-01", [summary(1, FEBRUARY), initial_summaries[1], {}]
        ),
    )
    expected = [
        (2024, 12, 0, 0, 0, 1, False),
        (2025, 1, 0, 1, 0, 0, True),
        (2025, 2, 1, 0, 0, 1, True),
        (None, None, 0, 0, 1, 1, True),
    ]
    assert_rows(refresh(lake, "activities"), expected)
    assert december_files.items() < list_data_files(table).items()
    actual_df = table.read().select("activity_id", "month", "calories")
    assert_rows(actual_df, [(1, 2, None), (2, 12, None), (None, None, None)])
