WITH progressed AS (
    SELECT activity_id, timestamp,
           round(max(distance) OVER (PARTITION BY activity_id ORDER BY timestamp) * 100)::BIGINT AS cm
    FROM fit_records WHERE timestamp IS NOT NULL AND distance IS NOT NULL
),
arrivals AS (SELECT activity_id, cm, min(timestamp) AS end_time FROM progressed GROUP BY ALL),
starts AS (SELECT *, unnest([400, 1000, 5000, 10000]) AS target_m FROM progressed)
SELECT s.activity_id, target_m, epoch(end_time - timestamp)::BIGINT AS elapsed_sec, timestamp AS start_time, end_time
FROM starts s ASOF JOIN arrivals a ON s.activity_id = a.activity_id AND s.cm + target_m * 100 <= a.cm
QUALIFY row_number() OVER (PARTITION BY s.activity_id, target_m ORDER BY elapsed_sec, start_time) = 1
