SELECT activity_id, epoch(max(timestamp) - min(timestamp))::BIGINT AS span_sec,
       avg(speed) FILTER (is_early) / avg(heart_rate) FILTER (is_early) AS first_efficiency,
       avg(speed) FILTER (NOT is_early) / avg(heart_rate) FILTER (NOT is_early) AS second_efficiency,
       second_efficiency / first_efficiency AS efficiency_ratio
FROM (
    SELECT *, epoch(timestamp) < (min(epoch(timestamp)) OVER whole + max(epoch(timestamp)) OVER whole) / 2 AS is_early
    FROM fit_records WHERE timestamp IS NOT NULL AND speed > 0 AND heart_rate > 0
    WINDOW whole AS (PARTITION BY activity_id)
)
GROUP BY activity_id
HAVING span_sec >= 600
