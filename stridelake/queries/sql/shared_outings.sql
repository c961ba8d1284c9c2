WITH starts AS (SELECT * FROM activities WHERE start_lat BETWEEN -90 AND 90 AND start_lon BETWEEN -180 AND 180)
SELECT a.activity_id AS activity_a, b.activity_id AS activity_b, a.account_id AS account_a, b.account_id AS account_b,
       abs(epoch_us(a.start_time_utc) - epoch_us(b.start_time_utc)) // 1000000 AS gap_sec
FROM starts a
JOIN starts b
  ON b.start_time_utc BETWEEN a.start_time_utc - INTERVAL 300 SECONDS AND a.start_time_utc + INTERVAL 300 SECONDS
WHERE a.activity_id < b.activity_id AND a.account_id <> b.account_id
  AND 2 * 6371000 * asin(sqrt(least(1,
          pow(sin(radians(a.start_lat - b.start_lat) / 2), 2)
          + cos(radians(a.start_lat)) * cos(radians(b.start_lat)) * pow(sin(radians(a.start_lon - b.start_lon) / 2), 2)
      ))) <= 200
