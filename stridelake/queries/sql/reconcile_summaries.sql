SELECT activity_id, distance_m, max(distance) AS sample_distance_m,
       abs(distance_m - sample_distance_m) > distance_m * 0.05 AS distance_off,
       avg_hr, avg(heart_rate) FILTER (heart_rate > 0) AS sample_avg_hr,
       abs(avg_hr - sample_avg_hr) > 10 AS heart_rate_off
FROM activities JOIN fit_records USING (activity_id)
GROUP BY activity_id, distance_m, avg_hr
