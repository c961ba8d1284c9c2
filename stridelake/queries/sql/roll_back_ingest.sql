-- Uses the subqueries of raw_layer.sql.
WITH written AS (
    SELECT account_id, day, activity_id, true AS is_written FROM landings
    WHERE category = 'activities' AND json_normalize(before) IS DISTINCT FROM json_normalize(after)
)
SELECT account_id, day, activity_id, element_index AS position,
       try_cast(record ->> '$.distance' AS DOUBLE) AS distance_m,
       coalesce(is_listed AND (
           is_written OR activity_id IS NULL
           OR element_index < max(element_index) OVER (PARTITION BY path, activity_id)
       ), false) AS was_restored
FROM elements
LEFT JOIN written USING (account_id, day, activity_id)
LEFT JOIN (SELECT DISTINCT account_id, day, true AS is_listed FROM listings) USING (account_id, day)
WHERE category = 'activities'
