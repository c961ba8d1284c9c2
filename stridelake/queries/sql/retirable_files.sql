-- Uses the subqueries of raw_layer.sql.
WITH listed AS (
    SELECT category, account_id, day, activity_id, json_normalize(before) = json_normalize(after) AS is_claimed
    FROM landings SEMI JOIN listings USING (account_id, day, activity_id)
),
copies AS (
    SELECT category, path, account_id, day, activity_id FROM elements ANTI JOIN listings USING (account_id, day)
    UNION ALL
    SELECT category, path, account_id, day, activity_id FROM stored_records SEMI JOIN listings USING (account_id, day)
    UNION ALL
    SELECT 'fit', path, account_id, day, activity_id FROM zip_files
),
counts AS (
    SELECT path, count(*) FILTER (is_claimed) AS claimed, count(*) FILTER (is_claimed IS NULL) AS at_risk
    FROM copies LEFT JOIN listed USING (category, account_id, day, activity_id)
    GROUP BY path
)
SELECT category, path, coalesce(claimed, 0) AS records_claimed, coalesce(at_risk, 0) AS records_at_risk,
       records_at_risk = 0 AS is_retirable
FROM (SELECT category, path FROM json_files UNION ALL SELECT 'fit', path FROM zip_files)
LEFT JOIN counts USING (path)
