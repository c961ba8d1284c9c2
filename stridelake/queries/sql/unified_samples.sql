SELECT * RENAME (speed AS speed_mps, power AS power_w, distance AS distance_m, altitude AS elevation_m),
       'device' AS source
FROM fit_records
UNION ALL BY NAME
SELECT activity_id, timestamp, heart_rate, speed_mps, power_w, distance_m, elevation_m, position_lat, position_lon,
       year, month, 'chart' AS source
FROM activity_metrics
