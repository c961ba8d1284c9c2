"""Compare results, ignoring row order and allowing for floating-point error."""

import math
from pathlib import Path

import duckdb


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    def sort_key(row):
        return [
            f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df, expected):
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} in {df.columns}"
    assert len(actual) == len(expected)


def connect_duckdb(dataset_dir):
    """Open a DuckDB connection with each table of the dataset registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(dataset_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(source)).create_view(table_path.stem)
    return connection


def assert_matches_sql(df, query, dataset_dir):
    expected = connect_duckdb(dataset_dir).sql(query)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall())


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right
