-- Uses the subqueries of raw_layer.sql.
WITH outcomes AS (
    SELECT account_id, day,
           count(*) - count(old.record) AS inserted,
           count(*) FILTER (json_normalize(new.record) <> json_normalize(old.record)) AS updated,
           count(*) FILTER (json_normalize(new.record) = json_normalize(old.record)) AS unchanged
    FROM latest_listings new
    LEFT JOIN (SELECT * FROM stored_records WHERE category = 'activities') old USING (account_id, day, activity_id)
    GROUP BY ALL
),
surplus AS (
    SELECT account_id, day, count(*) - count(DISTINCT activity_id) AS elements
    FROM elements WHERE category = 'activities' GROUP BY ALL
)
SELECT account_id, day, feed_rows, inserted, updated, unchanged, coalesce(elements, 0) AS dropped,
       inserted + updated + dropped > 0 AS needs_write
FROM (SELECT account_id, day, count(*) AS feed_rows FROM listings GROUP BY ALL)
JOIN outcomes USING (account_id, day)
LEFT JOIN surplus USING (account_id, day)
