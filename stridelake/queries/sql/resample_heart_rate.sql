WITH readings AS (
    SELECT *, epoch(lead(timestamp) OVER in_time - timestamp)::BIGINT AS gap, lead(heart_rate) OVER in_time AS next_rate
    FROM fit_records WHERE timestamp IS NOT NULL AND heart_rate > 0
    WINDOW in_time AS (PARTITION BY activity_id ORDER BY timestamp)
)
SELECT activity_id, timestamp, heart_rate::DOUBLE AS heart_rate, false AS is_filled FROM readings
UNION ALL
SELECT activity_id, timestamp + to_seconds(step), heart_rate + (next_rate - heart_rate) * step / gap, true
FROM (SELECT *, unnest(range(1, gap)) AS step FROM readings WHERE gap <= 30)
