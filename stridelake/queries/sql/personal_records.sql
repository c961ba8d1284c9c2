SELECT *,
       lead(activity_id) OVER (PARTITION BY account_id, activity_type ORDER BY start_time_utc, activity_id) AS beaten_by
FROM (
    SELECT activity_id, account_id, activity_type, start_time_utc, distance_m,
           max(distance_m) OVER (
               PARTITION BY account_id, activity_type ORDER BY start_time_utc, activity_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS previous_best_m
    FROM activities
    WHERE activity_type IS NOT NULL AND start_time_utc IS NOT NULL AND distance_m > 0
)
WHERE previous_best_m IS NULL OR distance_m > previous_best_m
