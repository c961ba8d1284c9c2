SELECT activity_id, timestamp, heart_rate,
       count(*) OVER last_minute AS window_samples, avg(heart_rate) OVER last_minute AS rolling_heart_rate,
       heart_rate - lag(heart_rate) OVER (PARTITION BY activity_id ORDER BY timestamp) AS change_bpm
FROM fit_records
WHERE timestamp IS NOT NULL AND heart_rate > 0
WINDOW last_minute AS (PARTITION BY activity_id ORDER BY timestamp RANGE INTERVAL 59 SECONDS PRECEDING)
