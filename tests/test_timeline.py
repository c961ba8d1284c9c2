"""Tests for time series metrics, using short chunks to exercise chunk boundaries."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from stridelake.analytics import efforts, heart, sensors, terrain, tracks
from stridelake.analytics.phases import workout_phases
from stridelake.analytics.timeline import Timeline
from stridelake.queries import expected_sql, recordings
from stridelake.schemas import FIT_RECORDS_SCHEMA
from stridelake.sources.datasets import load
from tests import plain
from tests.builders import NOON, make_df
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
)

MEASUREMENTS = {
    "aerobic_decoupling": heart.aerobic_decoupling,
    "best_efforts": lambda timeline: efforts.best_efforts(timeline, chunk_m=3000),
    "kilometre_splits": efforts.kilometre_splits,
    "position_spikes": tracks.position_spikes,
    "power_curve": efforts.power_curve,
    "recording_segments": efforts.recording_segments,
    "resample_heart_rate": heart.resample_heart_rate,
    "rolling_heart_rate": heart.rolling_heart_rate,
    "sensor_dropouts": sensors.sensor_dropouts,
    "track_geometry": tracks.track_geometry,
    "weighted_power": efforts.weighted_power,
}


@pytest.fixture
def finely_chunked(spark, odd_folder):
    return Timeline(load(spark, odd_folder, "fit_records"), chunk_sec=17)


@pytest.mark.parametrize("name", MEASUREMENTS)
def test_metrics_are_independent_of_chunk_size(finely_chunked, odd_folder, name):
    assert_matches_sql(
        MEASUREMENTS[name](finely_chunked), expected_sql()[name], odd_folder
    )


def test_time_in_zones_is_independent_of_chunk_size(spark, finely_chunked, odd_folder):
    result_df = heart.time_in_zones(
        finely_chunked, load(spark, odd_folder, "heart_zones")
    )
    assert_matches_sql(result_df, expected_sql()["time_in_heart_zones"], odd_folder)


def load_time_series(folder, value_expr):
    """Return each activity's timestamps and non-null values of a SQL expression, in time order."""
    query = f"""
        SELECT activity_id, list(timestamp ORDER BY timestamp), list(value ORDER BY timestamp)
        FROM (SELECT *, {value_expr} AS value FROM fit_records)
        WHERE timestamp IS NOT NULL AND value IS NOT NULL GROUP BY activity_id
    """
    return connect_duckdb(folder).sql(query).fetchall()


def assert_terrain(profiles, gains_df, climbs_df):
    expected_gains = [
        (
            activity_id,
            len(altitudes),
            *(dm / 10 for dm in plain.ascent_and_descent(altitudes, 30)),
        )
        for activity_id, _, altitudes in profiles
    ]
    expected_climbs = [
        (
            activity_id,
            times[start],
            times[end],
            end - start + 1,
            (altitudes[end] - altitudes[start]) / 10,
        )
        for activity_id, times, altitudes in profiles
        for start, end in plain.find_climbs(altitudes, 200, 100)
    ]
    assert expected_climbs
    assert_rows(gains_df, expected_gains)
    assert_rows(climbs_df, expected_climbs)


def test_terrain_matches_reference_implementation(spark, folder):
    profiles = load_time_series(folder, "round(altitude * 10)::INT")
    result_dfs = recordings.elevation_gain(spark, folder), recordings.detect_climbs(
        spark, folder
    )
    assert_terrain(profiles, *result_dfs)


@pytest.mark.parametrize("chunk_sec", [1, 3, 11, 50])
def test_terrain_is_exact_across_chunk_boundaries(spark, chunk_sec):
    rng, profiles = random.Random(chunk_sec), []
    for activity_id in range(150):
        step, altitudes = rng.choice([2, 10, 25, 50]), [0]
        for _ in range(rng.randrange(200)):
            altitudes.append(altitudes[-1] + rng.randint(-3, 3) * step)
        times = [NOON + timedelta(seconds=i) for i in range(len(altitudes))]
        profiles.append((activity_id, times, altitudes))
    rows = [
        (activity_id, ts, dm / 10)
        for activity_id, times, altitudes in profiles
        for ts, dm in zip(times, altitudes)
    ]
    samples_df = make_df(
        spark, "activity_id long, timestamp timestamp_ntz, altitude double", rows
    )
    timeline = Timeline(samples_df, chunk_sec)
    assert_terrain(
        profiles, terrain.elevation_gain(timeline), terrain.detect_climbs(timeline)
    )


def assert_downsampled(folder, simplified_df):
    retained_points = defaultdict(dict)
    reference_count = 0
    for activity_id, ts, lat, lon in collect_sorted_rows(simplified_df):
        retained_points[activity_id][ts] = [lon, lat]
    position_expr = (
        "if(position_lon + position_lat IS NULL, NULL, [position_lon, position_lat])"
    )
    for activity_id, times, points in load_time_series(folder, position_expr):
        indexes = [
            i
            for i, ts in enumerate(times)
            if retained_points[activity_id].get(ts) == points[i]
        ]
        assert len(indexes) == len(retained_points[activity_id])
        assert (indexes[0], indexes[-1]) == (0, len(times) - 1)
        for start, end in pairwise(indexes):
            for point in points[start:end]:
                assert (
                    plain.distance_to_segment(point, points[start], points[end]) <= 1e-4
                )
        reference_count += plain.douglas_peucker_count(points, 1e-4)
    assert sum(map(len, retained_points.values())) <= 1.5 * reference_count


def test_simplified_tracks_stay_within_tolerance_and_point_limit(spark, folder):
    assert_downsampled(folder, recordings.simplify_tracks(spark, folder))


def test_track_simplification_is_independent_of_task_size(spark):
    rng = random.Random(3)
    latitudes = {
        1: [i * 1e-5 for i in range(40_000)],
        2: [
            abs(i - 400) * 1e-5 + i**2 * 2e-8 + rng.gauss(0, 4e-5) for i in range(1200)
        ],
    }
    rows = [
        (activity_id, NOON + timedelta(seconds=i), latitude, i * 1e-5)
        for activity_id, series in latitudes.items()
        for i, latitude in enumerate(series)
    ]
    schema = "activity_id long, timestamp timestamp_ntz, position_lat double, position_lon double"
    timeline = Timeline(make_df(spark, schema, rows))
    distributed_rows = collect_sorted_rows(
        tracks.simplify_tracks(timeline, task_points=400)
    )
    assert distributed_rows == collect_sorted_rows(
        tracks.simplify_tracks(timeline, task_points=10**6)
    )
    curved_track = [[lon, lat] for activity_id, _, lat, lon in rows if activity_id == 2]
    activity_ids = [row[0] for row in distributed_rows]
    assert (activity_ids.count(1), activity_ids.count(2)) == (
        2,
        plain.douglas_peucker_count(curved_track, 1e-4),
    )


def test_detects_phases_of_interval_session_and_steady_run(spark):
    rng = random.Random(8)
    intervals = [
        (300, 2.2),
        (120, 4.5),
        (90, 1.8),
        (120, 4.5),
        (90, 1.8),
        (120, 4.5),
        (240, 2.0),
    ]
    speeds = {
        1: [speed for seconds, speed in intervals for _ in range(seconds)],
        2: [3.0] * 900,
    }
    rows = [
        dict(
            activity_id=activity_id,
            timestamp=NOON + timedelta(seconds=second),
            speed=speed * rng.uniform(0.9, 1.1),
            heart_rate=rng.choice([None, 0, 254, *[int(90 + 18 * speed)] * 20]),
        )
        for activity_id, series in speeds.items()
        for second, speed in enumerate(series)
    ]
    no_signal_row = dict(activity_id=3, timestamp=NOON)
    phases_df = workout_phases(
        Timeline(
            make_df(spark, FIT_RECORDS_SCHEMA, [*rows, no_signal_row]), chunk_sec=100
        )
    )
    phase_names = [
        "warm_up",
        "work",
        "recovery",
        "work",
        "recovery",
        "work",
        "cool_down",
    ]
    expected = [
        (1, i + 1, phase_names[i], seconds) for i, (seconds, _) in enumerate(intervals)
    ]
    result_df = phases_df.select("activity_id", "phase_no", "phase", "sample_count")
    assert_rows(result_df, [*expected, (2, 1, "work", 900), (3, 1, "no_signal", 1)])


def test_phases_are_detected_per_session_and_pauses_are_not_recovery(spark):
    def make_segment(start_sec, duration_sec, speed):
        times = (
            NOON + timedelta(seconds=start_sec + second)
            for second in range(duration_sec)
        )
        return [dict(activity_id=1, timestamp=ts, speed=speed) for ts in times]

    walk = [
        *make_segment(0, 120, 0.8),
        *make_segment(120, 300, 1.6),
        *make_segment(420, 120, 0.8),
    ]
    ride_start = 40 * 86_400
    ride = [
        *make_segment(ride_start, 120, 4.0),
        *make_segment(ride_start + 120, 300, 9.0),
    ]
    pause_boundary_rows = [
        *make_segment(ride_start + 420, 10, 2.0),
        *make_segment(ride_start + 710, 10, 2.0),
    ]
    ride += [
        *pause_boundary_rows,
        *make_segment(ride_start + 720, 300, 9.0),
        *make_segment(ride_start + 1020, 120, 4.0),
    ]
    phases_df = workout_phases(
        Timeline(make_df(spark, FIT_RECORDS_SCHEMA, walk + ride))
    )
    assert collect_sorted_rows(
        phases_df, "phase_no", "session_no", "phase", "active_sec"
    ) == [
        (1, 1, "warm_up", 119),
        (2, 1, "work", 300),
        (3, 1, "cool_down", 120),
        (4, 2, "warm_up", 119),
        (5, 2, "work", 619),
        (6, 2, "cool_down", 120),
    ]


def test_phases_cover_each_timestamped_sample_once_without_long_gaps(spark, folder):
    phases_by_activity = defaultdict(list)
    for row in sorted(
        collect_sorted_rows(recordings.detect_workout_intervals(spark, folder))
    ):
        phases_by_activity[row[0]].append(row[3:6])
    for activity_id, times, _ in load_time_series(folder, "1"):
        for start, end, count in phases_by_activity[activity_id]:
            assert (times[0], times[count - 1]) == (start, end)
            assert all(
                b - a <= timedelta(minutes=10) for a, b in pairwise(times[:count])
            )
            times = times[count:]
        assert not times
