-- Uses the subqueries of raw_layer.sql.
WITH fields AS (
    SELECT *, unnest(list_distinct(json_keys(before) || json_keys(after))) AS field
    FROM landings
    WHERE category = 'activities' AND json_normalize(before) <> json_normalize(after)
),
compared AS (
    SELECT *, '/' || replace(replace(field, '~', '~0'), '/', '~1') AS pointer,
           coalesce(json_normalize(json_extract(before, pointer)), 'null')
               <> coalesce(json_normalize(json_extract(after, pointer)), 'null') AS differs
    FROM fields
)
SELECT account_id, day, activity_id, seq,
       coalesce(list(field ORDER BY field) FILTER (differs), []) AS changed_fields
FROM compared JOIN latest_listings USING (account_id, day, activity_id)
GROUP BY ALL
