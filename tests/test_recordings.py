"""Tests comparing the queries that decode binary recordings against a reference decoder."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from stridelake.queries import audits, expected_sql, rebuilds, streams
from stridelake.sources.recordings import decode_recordings, decoded_samples
from tests import plain
from tests.builders import make_df, make_recording
from tests.compare import assert_rows, connect_duckdb


def load_validated_recordings(folder):
    """Yield each recording's file info (with skip reason), activity ID and messages in path order."""
    query = "SELECT path, account_id, content FROM fit_files WHERE path LIKE '%.zip' ORDER BY path"
    for path, account_id, content in connect_duckdb(folder).sql(query).fetchall():
        id_match = re.search(r"/([1-9][0-9]{0,17})\.zip$", path)
        status, _, data = plain.extract_member(content)
        messages = None if data is None else plain.parse_messages(data)
        skip_reason = (
            status if data is None else "bad_recording" if messages is None else None
        )
        file_info = (
            path,
            account_id,
            skip_reason if id_match else "bad_name",
            len(content),
        )
        yield file_info, id_match and int(id_match[1]), [] if file_info[2] else messages


def expected_samples(folder):
    latest_by_key = {
        (activity_id, sample[0]): (activity_id, *sample)
        for _, activity_id, messages in load_validated_recordings(folder)
        for sample in plain.extract_samples(messages)
    }
    return [
        (*row, ts and ts.year, ts and ts.month)
        for (_, ts), row in latest_by_key.items()
    ]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def aggregate_non_null(agg_func, rows, index):
    values = [row[index] for row in rows if row[index] is not None]
    return agg_func(values) if values else None


def test_rebuilt_fit_records(spark, folder):
    assert_rows(rebuilds.rebuild_fit_records(spark, folder), expected_samples(folder))


def test_quarantined_files(spark, folder):
    expected = [
        file_info
        for file_info, _, _ in load_validated_recordings(folder)
        if file_info[2]
    ]
    reasons = {file_info[2] for file_info in expected}
    assert reasons == {"bad_name", "bad_archive", "no_member", "bad_recording"}
    assert_rows(audits.quarantine_fit_files(spark, folder), expected)


def test_message_counts_by_type(spark, folder):
    file_counters = [
        Counter(n for n, _ in messages)
        for _, _, messages in load_validated_recordings(folder)
    ]
    counts_by_type = {
        n: [counter[n] for counter in file_counters if n in counter]
        for n in set().union(*file_counters)
    }
    expected = [
        (message_type, sum(counts), len(counts), max(counts))
        for message_type, counts in counts_by_type.items()
    ]
    assert_rows(audits.fit_message_census(spark, folder), expected)


def test_archive_members(spark, folder):
    expected = []
    query = "SELECT DISTINCT download_id, activity_id, content FROM fit_downloads"
    for *ids, content in connect_duckdb(folder).sql(query).fetchall():
        status, name, data = plain.extract_member(content)
        size_and_hash = (
            (None, None)
            if data is None
            else (len(data), hashlib.sha256(data).hexdigest())
        )
        expected.append((*ids, status, name, *size_and_hash))
    assert_rows(audits.extract_archive_member(spark, folder), expected)


def test_streamed_recordings_match_batch_rebuild(spark, folder):
    aggregations = [(min, 1), (max, 1), (sum, 2), (max, 6)]
    expected = [
        (
            activity_id,
            len(rows),
            *(
                aggregate_non_null(agg_func, rows, index)
                for agg_func, index in aggregations
            ),
        )
        for activity_id, rows in group_rows(
            expected_samples(folder), lambda row: row[0]
        )
    ]
    assert_rows(streams.stream_fit_records(spark, folder), expected)


def test_rebuilding_all_tables_reports_every_month(spark, folder):
    def fetch_expected_rows(name, time_col):
        table = connect_duckdb(folder).sql(expected_sql()[f"rebuild_{name}"])
        return table.select("activity_id", time_col, "year", "month").fetchall()

    tables = {
        "activities": fetch_expected_rows("activities", "start_time_local"),
        "fit_records": expected_samples(folder),
        "activity_metrics": fetch_expected_rows("activity_metrics", "timestamp"),
    }
    expected = [
        (name, *year_month, len(rows), len({row[0] for row in rows} - {None}))
        + (aggregate_non_null(min, rows, 1), aggregate_non_null(max, rows, 1))
        for name, table in tables.items()
        for year_month, rows in group_rows(table, lambda row: row[-2:])
    ]
    assert_rows(rebuilds.rebuild_all_tables(spark, folder), expected)


def connect_with_current_metrics(folder):
    """Return a DuckDB connection with ``current`` (latest valid responses) and their ``metrics``."""
    connection = connect_duckdb(folder)
    statements = expected_sql()
    connection.execute(f"""
        CREATE TABLE current AS
        SELECT activity_id, max(response_id) AS response_id,
               arg_max(payload, response_id) AS payload
        FROM ({statements["validate_responses"]})
        JOIN detail_responses USING (response_id, activity_id)
        WHERE reject_reason IS NULL GROUP BY activity_id;
        CREATE OR REPLACE VIEW detail_files AS
        SELECT activity_id || '/year=2025/month=01/day=01.json' AS path, 1 AS account_id,
               NULL AS modified_at, '[' || payload || ']' AS content
        FROM current;
        CREATE TABLE metrics AS {statements["rebuild_activity_metrics"]}
    """)
    return connection


def test_streamed_metrics_keep_only_samples_from_latest_response(spark, folder):
    expected = connect_with_current_metrics(folder).sql("""
        SELECT activity_id, response_id, count(metrics.activity_id), min(timestamp), max(timestamp),
               avg(heart_rate)
        FROM current LEFT JOIN metrics USING (activity_id) GROUP BY ALL
    """)
    assert_rows(streams.stream_activity_metrics(spark, folder), expected.fetchall())


def test_end_to_end_fails_on_non_numeric_listing_measure(spark, odd_folder):
    with pytest.raises(Exception, match="is not a number"):
        rebuilds.feed_to_sql(spark, odd_folder)


@pytest.fixture
def numeric_folder(folder, tmp_path):
    """Copy the dataset without listings whose non-numeric distance or duration fails a rebuild."""
    connection = connect_duckdb(folder)
    for name in ("detail_responses", "fit_downloads", "summary_files", "detail_files"):
        connection.table(name).write_parquet(str(tmp_path / f"{name}.parquet"))
    is_non_numeric = (
        """regexp_matches(payload, '"(distance|duration)": (true|" |[[])')"""
    )
    feed = connection.table("activity_feed").filter(f"{is_non_numeric} IS NOT TRUE")
    feed.write_parquet(str(tmp_path / "activity_feed.parquet"))
    return str(tmp_path)


def test_end_to_end_from_logs_to_sql(spark, numeric_folder):
    folder = numeric_folder
    activities = connect_with_current_metrics(folder).sql(f"""
        SELECT summary ->> '$.activityType.typeKey', (summary ->> 'distance')::DOUBLE,
               (SELECT count(*) FROM metrics WHERE activity_id = id),
               (SELECT arg_min(content, download_id) FROM fit_downloads WHERE activity_id = id)
        FROM (
            SELECT activity_id AS id, arg_max(payload, (day, seq)) AS summary
            FROM ({expected_sql()["validate_activities"]}) JOIN activity_feed USING (seq)
            WHERE reject_reason IS NULL GROUP BY activity_id
        )
    """)

    def count_distinct_timestamps(content):
        messages = plain.parse_messages(plain.extract_member(content)[2] or b"")
        return len({sample[0] for sample in plain.extract_samples(messages or [])})

    expected = [
        (
            sport,
            len(rows),
            aggregate_non_null(sum, rows, 1),
            aggregate_non_null(sum, rows, 2),
        )
        + (sum(count_distinct_timestamps(row[3]) for row in rows),)
        for sport, rows in group_rows(activities.fetchall(), lambda row: row[0])
    ]
    assert_rows(rebuilds.feed_to_sql(spark, folder), expected)


def test_deduplicates_timestamps_across_slices_of_long_recording(spark):
    heart_rates = [second % 250 for second in range(9000)]
    content = make_recording(*heart_rates) + make_recording(255)
    schema = "path string, account_id long, activity_id long, content binary"
    decoded_df = decode_recordings(make_df(spark, schema, [("1.zip", 1, 1, content)]))
    assert decoded_df.count() == 3
    samples = decoded_samples(decoded_df).sort("timestamp").toArrow()
    assert samples["heart_rate"].to_pylist() == [None, *heart_rates[1:]]
