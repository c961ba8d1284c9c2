WITH steps AS (
    SELECT *, epoch(timestamp - lag(timestamp) OVER in_time)::BIGINT AS gap, lag(speed) OVER in_time AS speed_before
    FROM fit_records WHERE timestamp IS NOT NULL
    WINDOW in_time AS (PARTITION BY activity_id ORDER BY timestamp)
)
SELECT activity_id, segment_no::INT AS segment_no, min(timestamp) AS start_time, max(timestamp) AS end_time,
       count(*) AS sample_count,
       coalesce(sum(gap) FILTER (gap <= 30 AND speed_before >= 0.5), 0)::BIGINT AS moving_sec,
       max(gap) FILTER (gap > 30) AS pause_before_sec
FROM (SELECT *, 1 + count(*) FILTER (gap > 30) OVER (PARTITION BY activity_id ORDER BY timestamp) AS segment_no FROM steps)
GROUP BY ALL
