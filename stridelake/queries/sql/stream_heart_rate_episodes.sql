WITH steps AS (
    SELECT *, coalesce(
                  lag(heart_rate) OVER in_time >= 160 AND timestamp - lag(timestamp) OVER in_time <= INTERVAL 30 SECONDS,
                  false
              ) AS continues
    FROM fit_records WHERE timestamp IS NOT NULL
    WINDOW in_time AS (PARTITION BY activity_id ORDER BY timestamp)
)
SELECT activity_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS sample_count,
       max(heart_rate) AS peak_heart_rate
FROM (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY activity_id ORDER BY timestamp) AS episode
    FROM steps WHERE heart_rate >= 160
)
GROUP BY activity_id, episode
HAVING end_time - start_time >= INTERVAL 60 SECONDS
