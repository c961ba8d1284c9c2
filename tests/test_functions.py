import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, parse_json

from stridelake.functions import geo, json_values, numbers, paths, times


@pytest.fixture
def check(spark):
    """Return a helper that casts string inputs to a type and checks a column function's outputs."""

    def assert_outputs(function, data_type, cases):
        def to_typed_literal(text):
            literal = lit(text).cast("string")
            return (
                parse_json(literal) if data_type == "json" else literal.cast(data_type)
            )

        results = spark.range(1).select(
            array(*(function(to_typed_literal(text)) for text in cases))
        )
        assert dict(zip(cases, results.toArrow()[0][0].as_py())) == cases

    return assert_outputs


def test_as_integer_accepts_only_64_bit_json_integers(check):
    cases = {"7": 7, "-7": -7, "7.0": None, '"7"': None, "true": None, str(2**63): None}
    check(json_values.as_integer, "json", cases)


def test_as_number_accepts_strings_only_in_json_number_format(check):
    valid = {"7": 7.0, "1e-5": 1e-5, '"-1.5E2"': -150.0, "0.1": 0.1}
    invalid = [
        '" 1"',
        '"1\\n"',
        '"01"',
        '"1."',
        '"NaN"',
        '"1d"',
        '""',
        "true",
        "[1]",
        "null",
    ]
    check(json_values.as_number, "json", {**valid, **dict.fromkeys(invalid)})


def test_json_type_identifies_each_type(check):
    cases = {
        "[]": "array",
        "false": "boolean",
        "null": "null",
        "-1": "number",
        '"1"': "string",
    }
    check(json_values.json_type, "json", {**cases, "{}": "object", None: None})


def test_value_digest_ignores_formatting_but_detects_content_changes(check):
    original = json_values.value_digest(
        parse_json(lit('{"a":[1,2],"b":{"x":"é","y":1.0}}'))
    )
    cases = {
        '{ "b": {"y": 1, "x": "\\u00e9"},\n "a": [1, 2] }': True,
        '{"a":[2,1],"b":{"x":"é","y":1}}': False,
        '{"a":[1,2],"b":{"x":"É","y":1}}': False,
        '{"a":[1,2],"b":{"x":"é","y":1},"c":null}': False,
    }
    check(lambda value: json_values.value_digest(value) == original, "json", cases)


def test_parse_local_date_uses_only_first_ten_characters(check):
    valid = dict.fromkeys(
        ["2026-01-05 08:00:00", "2026-01-05T99", "2026-1-5"], date(2026, 1, 5)
    )
    invalid = [
        "2026-02-30",
        "2026-1-5 08:00",
        " 2026-01-05",
        "0000-01-01",
        "2026",
        "",
        None,
    ]
    check(times.parse_local_date, "string", {**valid, **dict.fromkeys(invalid)})


def test_parse_timestamp_ntz_requires_exact_format_and_ignores_dst(check):
    invalid = [
        "2026-01-05T08:00:00",
        "2026-01-05 24:00:00",
        "2026-01-05 08:00:00.5",
        "2026-01-05",
    ]
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid),
    }
    check(times.parse_timestamp_ntz, "string", cases)


def test_from_epoch_millis_truncates_toward_zero(check):
    cases = {
        "1452826800000.0": datetime(2016, 1, 15, 3),
        "1710037800000.9": datetime(2024, 3, 10, 2, 30),
        "-1.9": datetime(1969, 12, 31, 23, 59, 59, 999000),
        None: None,
    }
    check(times.from_epoch_millis, "double", cases)


def test_epoch_micros_is_exact_before_and_after_epoch(check):
    cases = {
        "2024-03-10 02:30:00.000001": 1710037800000001,
        "1969-12-31 23:59:58.5": -1500000,
    }
    check(times.epoch_micros, "timestamp_ntz", cases)


def test_truncates_to_minute_and_week_start(check):
    minute_cases = {
        "2024-03-10 02:30:59.9": datetime(2024, 3, 10, 2, 30),
        "1969-12-31 23:59:30": datetime(1969, 12, 31, 23, 59),
    }
    check(times.minute_start, "timestamp_ntz", minute_cases)
    check(
        times.week_start,
        "date",
        dict.fromkeys(["2024-12-30", "2025-01-05"], date(2024, 12, 30)),
    )


def test_id_from_path_parses_only_valid_recording_filenames(check):
    invalid = [
        "a/012.zip",
        "a/12 (1).zip",
        "a/1.2.zip",
        "a/12.ZIP",
        f"a/{10**18}.zip",
        "a/.zip",
    ]
    check(paths.id_from_path, "string", {"a/12.zip": 12, **dict.fromkeys(invalid)})


def test_raw_paths_round_trip_with_and_without_an_account(check):
    def rebuild_path(path):
        parts = (
            paths.account_from_path(path),
            paths.day_from_path(path),
            paths.id_from_path(path),
        )
        return paths.raw_path("fit", *parts)

    bronze_path = "bronze/fit/year=2025/month=01/day=05/12.zip"
    check(
        rebuild_path,
        "string",
        {path: path for path in (bronze_path, f"accounts/7/{bronze_path}")},
    )


def test_converts_semicircles_to_degrees(check):
    check(
        geo.semicircles_to_degrees,
        "int",
        {"-1073741824": -90.0, "523255203": 43.85874445550144},
    )


def test_great_circle_distance_handles_antimeridian(check):
    def distance_m(lon):
        return F.round(geo.great_circle_m(lit(0.0), lit(179.5), lit(0.0), lon))

    half_circumference = round(math.pi * geo.EARTH_RADIUS_M)
    check(
        distance_m,
        "double",
        {"-179.5": 111_195, "179.5": 0, "-0.5": half_circumference, None: None},
    )


def test_map_cells_are_distinct_around_zero_and_across_blocks(spark):
    grid = spark.range(700 * 700)
    lat = (floor(col("id") / 700) - 349.5) / 1000
    lon = (col("id") % 700 - 349.5) / 1000
    assert grid.select(geo.map_cell(lat, lon)).distinct().count() == 700 * 700


def test_round_to_integer_rounds_half_away_from_zero(check):
    check(
        numbers.round_to_integer,
        "double",
        {"2.5": 3, "-2.5": -3, "-481.9999999": -482, "0": 0},
    )
