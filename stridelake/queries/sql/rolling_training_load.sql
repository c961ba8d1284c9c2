WITH dated AS (
    SELECT account_id, start_time_local::DATE AS day, duration_sec FROM activities
    WHERE start_time_local IS NOT NULL AND duration_sec > 0
),
days AS (
    SELECT account_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM dated GROUP BY account_id
),
loads AS (
    SELECT account_id, day, coalesce(sum(duration_sec / 60), 0) AS load_min
    FROM days LEFT JOIN dated USING (account_id, day) GROUP BY ALL
)
SELECT *, sum(load_min) OVER (PARTITION BY account_id ORDER BY day ROWS 6 PRECEDING) / 7 AS acute_min,
       sum(load_min) OVER (PARTITION BY account_id ORDER BY day ROWS 27 PRECEDING) / 28 AS chronic_min,
       acute_min / nullif(chronic_min, 0) AS load_ratio
FROM loads
