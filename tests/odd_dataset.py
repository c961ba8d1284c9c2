"""A small synthetic dataset in which nearly every row covers an edge case. Its malformed JSON
and corrupt recordings are intentional."""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from stridelake import schemas
from tests.builders import (
    make_archive,
    make_arrow_table,
    make_detail_document,
    make_download,
    listing,
    make_raw_file,
    make_recording,
    make_response,
    summary,
)

# Just before a daylight-saving gap, a month end, an ISO year end and a leap day.
_START_TIMES = [
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 3, 31, 23, 55),
    datetime(2024, 12, 29, 23, 58),
    datetime(2024, 2, 28, 23, 50),
]
_COORDINATES = [
    (10.0, 179.9995),
    (10.0, -179.9995),
    (90.0, 0.0),
    (89.9995, 120.0),
    (-0.0004, 0.0004),
]
_SPORTS = [
    "running",
    "running",
    "running",
    "trail_running",
    "Running",
    "",
    "randonnée",
    None,
]
TIME_AND_HEART_RATE_KEYS = ["directTimestamp", "directHeartRate"]


def write_edge_case_dataset(folder):
    rng = random.Random(11)
    tables = {
        "activity_feed": (schemas.FEED_SCHEMA, _make_feed()),
        "detail_responses": (schemas.RESPONSES_SCHEMA, _make_responses()),
        "fit_downloads": (schemas.DOWNLOADS_SCHEMA, _make_downloads()),
        "summary_files": (schemas.JSON_FILES_SCHEMA, _make_summary_files()),
        "detail_files": (schemas.JSON_FILES_SCHEMA, _make_detail_files()),
        "fit_files": (schemas.BINARY_FILES_SCHEMA, _make_fit_files()),
        "activities": (schemas.ACTIVITIES_SCHEMA, list(_make_activities(rng))),
        "fit_records": (
            schemas.FIT_RECORDS_SCHEMA,
            samples := list(_make_fit_records(rng)),
        ),
        "activity_metrics": (
            schemas.ACTIVITY_METRICS_SCHEMA,
            list(_make_metrics(rng, samples)),
        ),
        "heart_zones": (schemas.HEART_ZONES_SCHEMA, _make_zones()),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")


def _make_feed():
    original = summary(
        1, activityName='Über "Berg"', distance="5000.5", gear={"a": 1, "b": [1, 2]}
    )
    edited = {**original, "gear": {"b": [2, 1], "a": 1}, "note.x": None}
    payloads = [
        original,
        json.dumps(dict(reversed(original.items())), indent=1, ensure_ascii=False),
        edited,
        original,
        summary(1, "2025-02-28T23:59:59", distance=7, duration=" 7"),
        summary(2, "2025-1-5", activityName=5, distance=True),
        summary(1, "2025-03-02 00:00:00", activityType={"typeKey": "running"}),
        summary(2, "2025-03-02 00:00:00"),
        summary(2, "2025-1-5", distance=[1]),
        summary(3, "2025-03-01 25:00:00", distance="1e3", duration=12.5),
        summary(3, "2024-12-31 23:59:59", distance=None),
        summary(4, "2025-01-06 08:00:00"),
        summary(-5, "2025-01-07 08:00:00"),
        summary(6, "2025-02-30 08:00:00"),
        summary(6, "2025-1-5 08:00:00"),
        summary(6, " 2025-01-05"),
        summary(6, 20250105),
        summary("7"),
        summary(7.0),
        summary(2**63),
        summary(None),
        {"ActivityId": 8, "linked": summary(8)},
        json.dumps([summary(9)]),
        json.dumps(summary(9))[:-1],
        json.dumps(summary(9)) * 2,
        json.dumps(summary(9)) + "," + json.dumps(summary(9)),
        "null",
        "",
        None,
    ]
    offsets_sec = [0, 0, 600, 1200.5, 40 * 86400, -40 * 86400]
    rows = [
        listing(seq * 70_000, p, after_sec=offsets_sec[seq % 6])
        for seq, p in enumerate(payloads)
    ]
    return [*rows, rows[0], rows[2], rows[-1], listing(5, summary(20), account_id=10)]


def _make_responses():
    rows = [
        make_response(
            1,
            1,
            make_detail_document(1, TIME_AND_HEART_RATE_KEYS, (1000, 100), (2000, 110)),
            after_sec=0,
        ),
        make_response(
            2,
            1,
            make_detail_document(
                1, TIME_AND_HEART_RATE_KEYS, (1.7e12, None), (None, 90)
            ),
            after_sec=3600,
        ),
        make_response(3, 1, {}, after_sec=10),
        make_response(
            4, 2, {"activityId": 2, "metricDescriptors": None}, after_sec=3600.5
        ),
        make_response(
            5, 3, make_detail_document(4, TIME_AND_HEART_RATE_KEYS, (1000, 100))
        ),
        make_response(6, 3, '{"activityId": 3, "metricDesc'),
        make_response(7, 4, None),
        make_response(8, 99, make_detail_document(99, [], (1, 2))),
        make_response(
            9,
            20,
            make_detail_document(
                20, TIME_AND_HEART_RATE_KEYS, (1452826800000.0, 0.00001)
            ),
            after_sec=-1,
        ),
    ]
    return [*rows, rows[1]]


def _make_downloads():
    rows = [
        make_download(1, 1, None),
        make_download(
            2,
            1,
            make_archive(
                {"a/1.FIT": make_recording(100), "b.fit": make_recording(101)}
            ),
        ),
        make_download(3, 1, make_recording(102)),
        make_download(4, 2, b""),
        make_download(5, 3, make_archive({"notes.txt": b"none"})),
        make_download(6, 20, make_recording(100, 255)[:-1]),
        make_download(7, 99, make_recording(90)),
    ]
    return [*rows, rows[1]]


def _make_summary_files():
    full_summary = summary(
        1,
        startTimeGMT="2024-03-10 02:30:00",
        activityType={"typeKey": "running"},
        distance="12.5",
        duration=7,
    )
    start_times = ["2025-01-05T08:00:00", "2025-01-05 24:00:00", "2025-1-5 8:00:00"]
    bad_time_summaries = [
        summary(30 + i, t, activityType={"typeKey": i})
        for i, t in enumerate(start_times)
    ]
    dirty_summaries = [summary(1, calories=3), {"a": 1}, full_summary, summary(7.0)]
    return [
        make_raw_file("activities", "2025-01-05", dirty_summaries),
        make_raw_file("activities", "2025-01-06", [summary(4, "2025-01-06 08:00:00")]),
        make_raw_file(
            "activities",
            "2025-02-01",
            [summary(4, distance=None), summary(11), summary(11)],
        ),
        make_raw_file("activities", "2025-02-02", []),
        make_raw_file("activities", "2025-02-03", '[{"activityId": 1', ".json.tmp"),
        make_raw_file("activities", "2025-02-03", [summary(12)], ".JSON"),
        make_raw_file(
            "activities",
            "2025-01-05",
            [*bad_time_summaries, {"a": [], "é.b": None}],
            account_id=10,
        ),
        make_raw_file(
            "activities", "2024-12-05", [{"a": "x", "distance": 1}], account_id=9
        ),
    ]


def _make_detail_files():
    conflicting_descriptors = [
        ("directTimestamp", 0),
        ("directHeartRate", 1),
        ("directSpeed", 1),
        ("directspeed", 1),
        ("directPower", 2),
        ("directPower", 3),
        ("sumDistance", 4),
        ("sumDistance", 5),
        ("directElevation", 5),
        ("directLatitude", -1),
        ("directspeed", 9),
    ]
    documents = [
        make_detail_document(
            1,
            TIME_AND_HEART_RATE_KEYS,
            (1000.9, 100),
            (1000.0, None),
            (None, 1),
            (None, 2),
            (-1.5, 3),
        ),
        make_detail_document(1, TIME_AND_HEART_RATE_KEYS, (5000, 120)),
        make_detail_document(
            40,
            conflicting_descriptors,
            (1710037800000, 1, 2, 3, 4, 5),
            (1710037801000, 1),
            (),
        ),
        make_detail_document(41, [], (1, 2), (3, 4)),
        make_detail_document(None, ["directNew"], (1,)),
        {"activityId": 42, "metricDescriptors": None, "activityDetailMetrics": None},
    ]
    unchanged = make_detail_document(
        20, TIME_AND_HEART_RATE_KEYS, (1452826800000.0, 0.00001)
    )
    return [
        make_raw_file("activity_details", "2025-01-05", documents),
        make_raw_file(
            "activity_details",
            "2025-01-06",
            [make_detail_document(4, ["directSpeed "]), {}],
        ),
        make_raw_file(
            "activity_details",
            "2025-01-09",
            [make_detail_document(40, conflicting_descriptors), {}],
        ),
        make_raw_file("activity_details", "2025-01-05", [unchanged], account_id=10),
    ]


def _make_fit_files():
    valid_archive = make_archive({"1.fit": make_recording(100, 101, 102)})
    contents = {
        "1.zip": valid_archive,
        "2.zip": b"",
        "50.zip": make_recording(120),
        "51.zip": valid_archive[:-9],
        "52.zip": make_archive({"fit.txt": b""}),
        "53.zip": make_archive({"53.fit": b""}),
        "54.zip": make_recording(120) + b"\0",
        "55.zip": make_recording(),
        "007.zip": valid_archive,
        "1 (1).zip": valid_archive,
        "_1.zip": b"",
        f"{10**18}.zip": valid_archive,
        "56.zip.tmp": valid_archive,
    }
    files = [
        make_raw_file("fit", "2025-01-05", data, f"/{name}")
        for name, data in contents.items()
    ]
    return [
        *files,
        make_raw_file("fit", "2025-01-06", make_recording(255, 140), "/1.zip"),
    ]


def _make_zones():
    zones = [
        (1, "easy", -5, 100),
        (2, "wide", 120, 170),
        (3, "hard", 160, None),
        (4, "no", 9, 3),
    ]
    return [dict(zip(schemas.HEART_ZONES_SCHEMA.names, zone)) for zone in zones]


def _make_activities(rng):
    for activity_id in range(2, 400):
        days = rng.choice([0, 0, 0, rng.randrange(9), rng.randrange(-1200, 40)])
        seconds = rng.choice([0, 0, 300, 300.5, 600, 601, 3600])
        start_utc = rng.choice(_START_TIMES) + timedelta(days=days, seconds=seconds)
        start_local = rng.choice(
            [start_utc, start_utc + timedelta(seconds=-19830), start_utc, None]
        )
        lat, lon = rng.choice([*_COORDINATES, (None, 3.0), (91.0, 0.0)])
        yield dict(
            activity_id=activity_id,
            account_id=rng.choice([1, 1, 2, 3]),
            activity_type=rng.choice(_SPORTS),
            start_time_local=start_local,
            start_time_utc=start_utc if rng.random() > 0.05 else None,
            duration_sec=rng.choice(
                [None, -0.5, 0.0, 299.2, 300.0, 3000.0, 3600.0, 90_000.7]
            ),
            distance_m=rng.choice(
                [None, 0.0, 10_000.0, 10_000.0, rng.uniform(1, 30_000)]
            ),
            calories=rng.choice([None, 0.0, 1.0, 500.0]),
            avg_hr=rng.choice([None, 0.0, 130.0, 150.0]),
            start_lat=lat and lat - rng.choice([0, rng.uniform(0, 0.02)]),
            start_lon=lon,
            year=start_local and start_local.year,
            month=start_local and rng.choice([start_local.month] * 9 + [None]),
        )


def _make_fit_records(rng):
    def maybe_replace(value, choices, probability=0.05):
        return rng.choice(choices) if rng.random() < probability else value

    for activity_id, sample_count in enumerate(
        [1500, 400, 400, 400, 400, 400, 400, 2, 1, 0], start=1
    ):
        timestamp, (lat, lon) = (
            _START_TIMES[activity_id % 4],
            _COORDINATES[activity_id % 2 * 4],
        )
        heart_rate = 160
        power = 200
        speed = 3.0
        slope = 0.4
        distance = 0.0
        altitude = -3.0
        gap_probability = 0 if activity_id == 1 else 0.1
        yield dict(
            activity_id=activity_id, heart_rate=100, position_lat=lat, position_lon=lon
        )
        for _ in range(sample_count):
            timestamp += timedelta(
                seconds=maybe_replace(
                    1, [2, 5, 29, 30, 30, 31, 59, 60, 90_000], gap_probability
                )
            )
            heart_rate = maybe_replace(
                heart_rate, [None, 0, 99, 100, 159, 160, 160, 170, 254]
            )
            power = maybe_replace(
                power, [None, 0, 200, 350] if gap_probability else [0, 200, 350]
            )
            speed = maybe_replace(speed, [None, 0.0, 0.499, 0.5, 3.0])
            slope = maybe_replace(
                slope, [0, 1, 3, 5, 10, -1, -3, -5, -10, 0.4, -0.2], 0.3
            )
            distance = maybe_replace(distance, [0.0], 0.002) + rng.choice(
                [0, 0, 10, 20, 399.99]
            )
            altitude += slope
            lat += maybe_replace(0.0001, [0.001], gap_probability / 10)
            lon = (lon + 0.00001 + 180) % 360 - 180
            yield dict(
                activity_id=activity_id,
                timestamp=timestamp,
                heart_rate=heart_rate,
                power=power,
                speed=speed,
                distance=maybe_replace(round(distance, 2), [None]),
                altitude=maybe_replace(round(altitude, 1), [None]),
                position_lat=maybe_replace(lat, [None, lat + 0.3, 86.0], 0.02),
                position_lon=maybe_replace(lon, [None], 0.01),
            )


def _make_metrics(rng, samples):
    for sample in samples[::3]:
        jitter = timedelta(milliseconds=rng.choice([0, 0, -1, 1, 1000]))
        yield dict(
            activity_id=sample["activity_id"]
            + (1000 if sample["activity_id"] == 7 else 0),
            timestamp=sample.get("timestamp") and sample["timestamp"] + jitter,
            heart_rate=sample["heart_rate"],
            speed_mps=sample.get("speed"),
            distance_m=sample.get("distance"),
            stride_length_cm=rng.choice([None, 0.0, 110.0]),
        )
