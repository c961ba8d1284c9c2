"""Compare tables built from file lists against reference SQL and the reference FIT decoder."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from stridelake import schemas
from stridelake.functions.paths import FILE_EXTENSIONS
from stridelake.queries import expected_sql, rebuilds
from stridelake.sources.datasets import FILE_TABLES
from tests.builders import make_arrow_table
from tests.compare import assert_rows, connect_duckdb
from tests.test_recordings import expected_samples, group_rows, aggregate_non_null

SUM_COLUMNS = {
    "activities": ("distance_m", "avg_hr"),
    "fit_records": ("distance", "heart_rate"),
    "activity_metrics": ("distance_m", "heart_rate"),
}


def load_raw_files(folder):
    """Load a dataset's raw files for all categories, adding the ``day`` parsed from each path."""
    return [
        file | {"day": datetime(*map(int, re.findall(r"=(\d+)", file["path"])))}
        for category, table in FILE_TABLES.items()
        for file in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        if file["path"].endswith(FILE_EXTENSIONS[category])
    ]


@pytest.fixture
def typed_tables(tmp_path_factory):
    def build_tables(files):
        """Return the expected rows of each typed table. Later files in the list take precedence."""
        folder = tmp_path_factory.mktemp("ranked")
        ranked_files = [
            file | {"path": f"{rank:09}/{file['path']}"}
            for rank, file in enumerate(files)
        ]
        for category, table in FILE_TABLES.items():
            schema = (
                schemas.BINARY_FILES_SCHEMA
                if category == schemas.RECORDINGS
                else schemas.JSON_FILES_SCHEMA
            )
            category_files = [
                file for file in ranked_files if f"/bronze/{category}/" in file["path"]
            ]
            pq.write_table(
                make_arrow_table(schema, category_files), folder / f"{table}.parquet"
            )
        rows_by_table = {"fit_records": expected_samples(folder)}
        for name in ("activities", "activity_metrics"):
            rows_by_table[name] = (
                connect_duckdb(folder).sql(expected_sql()[f"rebuild_{name}"]).fetchall()
            )
        return {
            name: [dict(zip(schema.names, row)) for row in rows_by_table[name]]
            for name, schema in schemas.TYPED_TABLE_SCHEMAS.items()
        }

    return build_tables


def compute_checksums(tables, key):
    def sum_column(rows, column):
        return aggregate_non_null(lambda values: float(sum(values)), rows, column)

    return [
        (
            name,
            *group_key,
            len(rows),
            *(sum_column(rows, column) for column in SUM_COLUMNS[name]),
        )
        for name, table in tables.items()
        for group_key, rows in group_rows(table, key)
    ]


def test_build_from_file_list_matches_reference_in_both_orders(
    spark, folder, typed_tables
):
    files = sorted(
        load_raw_files(folder), key=lambda file: (file["modified_at"], file["path"])
    )
    expected = [
        (order, *row)
        for order, ordered_files in (
            ("oldest_first", files),
            ("newest_first", files[::-1]),
        )
        for row in compute_checksums(
            typed_tables(ordered_files), lambda row: (row["activity_id"],)
        )
    ]
    assert_rows(rebuilds.build_from_file_list(spark, folder), expected)
