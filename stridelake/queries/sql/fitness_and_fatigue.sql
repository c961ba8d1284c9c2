WITH loads AS (
    SELECT account_id, start_time_local::DATE AS day, sum(duration_sec / 60) AS minutes FROM activities
    WHERE start_time_local IS NOT NULL AND duration_sec > 0 GROUP BY ALL
),
days AS (
    SELECT account_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM loads GROUP BY account_id
)
SELECT d.account_id, d.day, coalesce(sum(minutes) FILTER (l.day = d.day), 0) AS load_min,
       sum(minutes / 42 * pow(41 / 42, d.day - l.day)) AS fitness,
       sum(minutes / 7 * pow(6 / 7, d.day - l.day)) AS fatigue
FROM days d JOIN loads l ON l.account_id = d.account_id AND l.day <= d.day
GROUP BY d.account_id, d.day
