WITH states AS (
    SELECT activity_id, timestamp, unnest(['heart_rate', 'power', 'position']) AS sensor,
           unnest([coalesce(heart_rate, 0) = 0, power IS NULL, position_lat IS NULL OR position_lon IS NULL]) AS missing
    FROM fit_records WHERE timestamp IS NOT NULL
),
bounded AS (
    SELECT *,
           max(timestamp) FILTER (NOT missing) OVER (PARTITION BY activity_id, sensor ORDER BY timestamp) AS lost,
           min(timestamp) FILTER (NOT missing) OVER (PARTITION BY activity_id, sensor ORDER BY timestamp DESC) AS found
    FROM states
)
SELECT activity_id, sensor, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS sample_count,
       epoch(found - lost)::BIGINT AS gap_sec
FROM bounded
WHERE missing AND lost IS NOT NULL AND found IS NOT NULL
GROUP BY activity_id, sensor, lost, found
