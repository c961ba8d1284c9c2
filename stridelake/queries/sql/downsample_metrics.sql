SELECT activity_id, date_trunc('minute', timestamp) AS minute_start, count(*) AS sample_count,
       avg(heart_rate) FILTER (heart_rate > 0) AS avg_heart_rate,
       max(heart_rate) FILTER (heart_rate > 0) AS max_heart_rate,
       avg(speed_mps) AS avg_speed_mps, avg(power_w) AS avg_power_w,
       arg_max(distance_m, timestamp) AS distance_m, arg_max(elevation_m, timestamp) AS elevation_m
FROM activity_metrics
WHERE timestamp IS NOT NULL
GROUP BY ALL
