-- Uses the subqueries of raw_layer.sql.
SELECT category, day, count(*) AS record_count, count(DISTINCT path) AS file_count,
       count(DISTINCT account_id) AS account_count, count(*) - count(activity_id) AS records_without_id
FROM (
    SELECT category, day, path, account_id, activity_id FROM elements
    UNION ALL
    SELECT 'fit', day, path, account_id, activity_id FROM zip_files
)
GROUP BY ALL
