WITH dated AS (
    SELECT *, date_trunc('week', start_time_local) AS monday FROM activities WHERE start_time_local IS NOT NULL
),
weeks AS (
    SELECT account_id, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAYS)) AS monday
    FROM dated GROUP BY account_id
)
SELECT *, lag(distance_m) OVER (PARTITION BY account_id ORDER BY week_start) AS previous_distance_m
FROM (
    SELECT account_id, monday::DATE AS week_start, count(activity_id) AS activity_count,
           count(DISTINCT start_time_local::DATE)::INT AS active_days,
           coalesce(sum(distance_m), 0) AS distance_m, coalesce(sum(duration_sec), 0) AS duration_sec
    FROM weeks LEFT JOIN dated USING (account_id, monday)
    GROUP BY ALL
)
