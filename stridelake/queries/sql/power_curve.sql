SELECT activity_id, window_sec, mean_power AS best_power_w, timestamp AS start_time
FROM (
    SELECT *, avg(power) OVER ahead AS mean_power
    FROM (
        SELECT *, unnest([1, 5, 60, 300, 1200]) AS window_sec
        FROM fit_records WHERE timestamp IS NOT NULL AND power IS NOT NULL
    )
    WINDOW ahead AS (
        PARTITION BY activity_id, window_sec ORDER BY timestamp
        RANGE BETWEEN CURRENT ROW AND to_seconds(window_sec - 1) FOLLOWING
    )
    QUALIFY count(*) OVER ahead = window_sec
)
QUALIFY row_number() OVER (PARTITION BY activity_id, window_sec ORDER BY mean_power DESC, timestamp) = 1
