-- Uses the subqueries of raw_layer.sql.
WITH written AS (
    SELECT account_id, day, activity_id, true AS is_written FROM landings
    WHERE category = 'activities' AND json_normalize(before) IS DISTINCT FROM json_normalize(after)
),
records AS (
    SELECT day, false AS is_dead FROM written
    UNION ALL
    SELECT day, coalesce(is_listed AND (
               is_written OR activity_id IS NULL
               OR element_index < max(element_index) OVER (PARTITION BY path, activity_id)
           ), false)
    FROM elements
    LEFT JOIN written USING (account_id, day, activity_id)
    LEFT JOIN (SELECT DISTINCT account_id, day, true AS is_listed FROM listings) USING (account_id, day)
    WHERE category = 'activities'
)
SELECT day, count(*) FILTER (NOT is_dead) AS records_kept, count(*) FILTER (is_dead) AS records_dropped
FROM records
GROUP BY day
HAVING bool_or(is_dead)
