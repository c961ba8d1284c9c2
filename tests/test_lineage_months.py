"""Lineage records exactly the month partitions in a table, without scanning its samples."""

from datetime import datetime

import pytest

from stridelake import schemas
from stridelake.operators.membership import KeySet
from stridelake.plans.lineage import Lineage, select_entries_by_kind
from stridelake.plans.rebuild import rebuild
from stridelake.streaming.tables import LiveActivityMetrics, LiveFitRecords
from tests.builders import (
    make_detail_document,
    make_fit_block,
    make_fit_definition,
    make_fit_message,
    make_df,
    write_raw_files,
    make_raw_file,
    make_recording,
    make_response,
)
from tests.compare import assert_rows
from tests.event_log import capture_tasks
from tests.odd_dataset import TIME_AND_HEART_RATE_KEYS
from tests.test_streaming import deliver


def assert_months(lake, table_name, expected):
    all_activity_ids = KeySet(
        make_df(lake.spark, "activity_id long", zip([None, *range(10)]))
    )
    months_df = select_entries_by_kind(
        Lineage(lake, table_name).of(all_activity_ids), "month"
    )
    assert_rows(months_df, expected)
    assert_rows(
        lake.typed(table_name).read().select(months_df.columns).distinct(), expected
    )


def test_fit_records_lineage_tracks_months_without_rescanning_samples(
    spark, lake, tmp_path
):
    year_boundary_recording = make_recording(
        *[100] * 5000, start=datetime(2024, 12, 31, 23, 59, 59)
    )
    untimed_recording = make_fit_block(
        make_fit_definition(["heart_rate"]), make_fit_message({"heart_rate": 90})
    )
    contents = {
        1: year_boundary_recording,
        2: untimed_recording,
        3: make_recording(),
        4: b"",
        "nameless": make_recording(80),
    }
    write_raw_files(
        lake,
        *(
            make_raw_file("fit", "2025-01-05", data, f"/{stem}.zip")
            for stem, data in contents.items()
        ),
    )
    write_raw_files(
        lake, make_raw_file("fit", "2025-01-06", year_boundary_recording, "/1.zip")
    )
    streamed_file = make_raw_file(
        "fit", "2025-03-01", make_recording(70, start=datetime(2025, 3, 1)), "/5.zip"
    )
    deliver(
        LiveFitRecords(lake),
        make_df(spark, schemas.BINARY_FILES_SCHEMA, [streamed_file]),
    )

    with capture_tasks(spark, tmp_path) as tasks:
        assert rebuild(lake, ["fit_records"]) == {"fit_records": 5002}
    assert_months(
        lake,
        "fit_records",
        [(1, 2024, 12), (1, 2025, 1), (2, None, None), (5, 2025, 3)],
    )
    assert sum(task.read_rows for task in tasks) < 500


def test_activity_metrics_lineage_tracks_months_without_rescanning_samples(
    spark, lake, tmp_path
):
    february_start_ms = 31 * 86_400_000
    documents = [
        *[
            make_detail_document(
                1,
                TIME_AND_HEART_RATE_KEYS,
                *((february_start_ms - 1 + i, 100) for i in range(5000)),
            )
        ]
        * 2,
        make_detail_document(2, TIME_AND_HEART_RATE_KEYS, (-0.5, 90), (None, 91)),
        make_detail_document(3, TIME_AND_HEART_RATE_KEYS, (-1, 90)),
        make_detail_document(4, ["directHeartRate"], (90,)),
        make_detail_document(5, TIME_AND_HEART_RATE_KEYS),
        # These two are never written to the table, so their out-of-range timestamps are harmless.
        make_detail_document(None, TIME_AND_HEART_RATE_KEYS, (1e300, 90), (1e18, 90)),
        make_detail_document(6, TIME_AND_HEART_RATE_KEYS, (1e300, 90), (1e18, 90)),
    ]
    write_raw_files(lake, make_raw_file(schemas.DETAILS, "2025-01-05", documents))
    streamed_response = make_response(
        1, 6, make_detail_document(6, TIME_AND_HEART_RATE_KEYS, (february_start_ms, 70))
    )
    deliver(
        LiveActivityMetrics(lake),
        make_df(spark, schemas.RESPONSES_SCHEMA, [streamed_response]),
    )

    with capture_tasks(spark, tmp_path) as tasks:
        assert rebuild(lake, ["activity_metrics"]) == {"activity_metrics": 5005}
    non_null_months = [
        (1, 1970, 1),
        (1, 1970, 2),
        (2, 1970, 1),
        (3, 1969, 12),
        (6, 1970, 2),
    ]
    assert_months(
        lake, "activity_metrics", [*non_null_months, (2, None, None), (4, None, None)]
    )
    assert sum(task.read_rows for task in tasks) < 500
