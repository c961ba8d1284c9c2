SELECT activity_type, a.year, a.month, count(*) AS sample_count, count(DISTINCT activity_id) AS activity_count,
       avg(heart_rate) FILTER (heart_rate > 0) AS avg_heart_rate, avg(speed) AS avg_speed, max(power) AS max_power
FROM fit_records LEFT JOIN activities a USING (activity_id)
GROUP BY ALL
