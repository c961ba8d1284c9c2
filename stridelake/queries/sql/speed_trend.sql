SELECT account_id, activity_type, count(*) AS activity_count, avg(y) AS mean_speed,
       regr_intercept(y, x) + regr_slope(y, x) * min(x) AS start_speed,
       regr_intercept(y, x) + regr_slope(y, x) * max(x) AS end_speed
FROM (
    SELECT *, distance_m / duration_sec AS y, start_time_utc::DATE - DATE '2023-01-01' AS x
    FROM activities
    WHERE activity_type IS NOT NULL AND start_time_utc IS NOT NULL AND distance_m > 0 AND duration_sec > 0
)
GROUP BY ALL
HAVING count(DISTINCT x) >= 5
