SELECT activity_id, date_trunc('minute', timestamp) - to_minutes(back) AS window_start, count(*) AS sample_count,
       avg(heart_rate) FILTER (heart_rate > 0) AS avg_heart_rate, avg(power) AS avg_power, max(speed) AS max_speed
FROM (SELECT *, unnest(range(5)) AS back FROM fit_records WHERE timestamp IS NOT NULL)
GROUP BY ALL
