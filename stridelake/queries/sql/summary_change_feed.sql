-- Uses the subqueries of raw_layer.sql.
WITH listed AS (
    SELECT account_id, day, activity_id, seq, old.element_index AS held_at,
           json_normalize(old.record) IS DISTINCT FROM json_normalize(new.record) AS differs
    FROM latest_listings new
    LEFT JOIN (SELECT * FROM stored_records WHERE category = 'activities') old USING (account_id, day, activity_id)
),
touched AS (
    SELECT *, element_index < max(element_index) OVER (PARTITION BY path, activity_id) AS is_repeated
    FROM elements SEMI JOIN listed USING (account_id, day)
    WHERE category = 'activities'
)
SELECT if(differs, 'added', 'claimed') AS change, account_id, day, activity_id,
       if(differs, 0, held_at) AS position, seq
FROM listed
UNION ALL
SELECT 'removed', account_id, day, activity_id, element_index, NULL
FROM touched LEFT JOIN listed USING (account_id, day, activity_id)
WHERE differs OR is_repeated OR activity_id IS NULL
