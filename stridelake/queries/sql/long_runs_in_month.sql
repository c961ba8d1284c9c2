SELECT activity_id, start_time_local, distance_m,
       CASE WHEN duration_sec > 0 THEN duration_sec * 1000 / distance_m END AS pace_sec_per_km,
       CASE WHEN pace_sec_per_km IS NULL THEN 'unknown' WHEN pace_sec_per_km < 300 THEN 'fast'
            WHEN pace_sec_per_km < 360 THEN 'steady' ELSE 'easy' END AS pace_band
FROM activities
WHERE year = 2024 AND month = 3 AND activity_type = 'running' AND distance_m >= 10000
