SELECT account_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::INT AS day_count,
       count(*) AS activity_count,
       row_number() OVER (PARTITION BY account_id ORDER BY day_count DESC, first_day) = 1 AS is_longest
FROM (
    SELECT account_id, start_time_local::DATE AS day,
           day - (dense_rank() OVER (PARTITION BY account_id ORDER BY day))::INT AS streak
    FROM activities WHERE start_time_local IS NOT NULL
)
GROUP BY account_id, streak
HAVING day_count >= 2
