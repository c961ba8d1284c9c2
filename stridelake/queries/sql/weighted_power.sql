SELECT activity_id, count(*) AS sample_count, avg(power) AS avg_power_w, count(mean_power) AS window_count,
       pow(avg(pow(mean_power, 4)), 0.25) AS weighted_power_w,
       weighted_power_w / nullif(avg_power_w, 0) AS variability
FROM (
    SELECT *, CASE WHEN count(*) OVER behind = 30 THEN avg(power) OVER behind END AS mean_power
    FROM fit_records WHERE timestamp IS NOT NULL AND power IS NOT NULL
    WINDOW behind AS (PARTITION BY activity_id ORDER BY timestamp RANGE INTERVAL 29 SECONDS PRECEDING)
)
GROUP BY activity_id
