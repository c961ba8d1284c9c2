SELECT 'activities' AS table_name, count(*) AS row_count, count(DISTINCT activity_id) AS activity_count,
       min(start_time_utc) AS first_time, max(start_time_utc) AS last_time,
       count(*) - count(start_time_utc) AS untimed_rows, max(max_hr) AS max_heart_rate
FROM activities
UNION ALL
SELECT 'fit_records', count(*), count(DISTINCT activity_id), min(timestamp), max(timestamp),
       count(*) - count(timestamp), max(heart_rate)
FROM fit_records
UNION ALL
SELECT 'activity_metrics', count(*), count(DISTINCT activity_id), min(timestamp), max(timestamp),
       count(*) - count(timestamp), max(heart_rate)
FROM activity_metrics
