WITH progressed AS (
    SELECT *, max(distance) OVER (PARTITION BY activity_id ORDER BY timestamp) AS progress
    FROM fit_records WHERE timestamp IS NOT NULL AND distance IS NOT NULL
),
steps AS (
    SELECT *, lag(timestamp, 1, timestamp) OVER in_time AS from_time, lag(progress, 1, progress) OVER in_time AS from_m
    FROM progressed WINDOW in_time AS (PARTITION BY activity_id ORDER BY timestamp)
)
SELECT activity_id, (floor(progress / 1000) + 1)::INT AS split_no, max(timestamp) AS end_time,
       epoch(max(timestamp) - min(from_time))::BIGINT AS elapsed_sec, max(progress) - min(from_m) AS distance_m,
       1000 * elapsed_sec / nullif(distance_m, 0) AS pace_sec_per_km,
       avg(heart_rate) FILTER (heart_rate > 0) AS avg_heart_rate
FROM steps
GROUP BY activity_id, split_no
