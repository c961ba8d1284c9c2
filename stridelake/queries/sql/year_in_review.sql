WITH dated AS (
    SELECT * REPLACE (year(start_time_local)::INT AS year),
           count(*) OVER (PARTITION BY account_id, year(start_time_local), activity_type) AS of_its_type,
           (SELECT max(altitude) FROM fit_records WHERE activity_id = a.activity_id) AS altitude
    FROM activities a WHERE start_time_local IS NOT NULL
)
SELECT * REPLACE (list_transform(range(1, 13), lambda m: coalesce(monthly_counts[m], 0)::BIGINT) AS monthly_counts)
FROM (
    SELECT account_id, year, count(*) AS activity_count, count(DISTINCT start_time_local::DATE)::INT AS active_days,
           coalesce(sum(distance_m), 0) AS distance_m, coalesce(sum(duration_sec), 0) AS duration_sec,
           coalesce(sum(elevation_gain_m), 0) AS elevation_gain_m,
           histogram(month(start_time_local)) AS monthly_counts,
           first(activity_type ORDER BY of_its_type DESC, activity_type) FILTER (activity_type IS NOT NULL) AS top_type,
           first(activity_id ORDER BY distance_m DESC, activity_id) FILTER (distance_m IS NOT NULL) AS longest_activity_id,
           max(altitude) AS highest_altitude_m
    FROM dated GROUP BY account_id, year
)
