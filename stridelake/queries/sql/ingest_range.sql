-- Uses the subqueries of raw_layer.sql.
WITH chosen AS (SELECT * FROM listings WHERE day BETWEEN '2025-01-01' AND '2025-02-28'),
held AS (SELECT * FROM landings WHERE before IS NOT NULL OR day BETWEEN '2025-01-01' AND '2025-02-28'),
changed_days AS (
    SELECT account_id, day FROM held
    WHERE category = 'activity_details' AND json_normalize(before) IS DISTINCT FROM json_normalize(after)
    UNION
    SELECT account_id, day FROM elements WHERE category = 'activity_details'
    GROUP BY ALL HAVING count(*) > count(DISTINCT activity_id)
),
reports AS (
    SELECT 'activities' AS category, count(*) AS reported FROM chosen
    UNION ALL
    SELECT 'activity_details', count(*) FROM changed_days SEMI JOIN chosen USING (account_id, day)
    UNION ALL
    SELECT 'fit', count(*) FROM held WHERE category = 'fit' AND before IS NULL
)
SELECT category, reported, count(activity_id) AS stored_keys
FROM reports LEFT JOIN held USING (category)
GROUP BY ALL
