-- Uses the subqueries of raw_layer.sql.
SELECT CASE WHEN activity_id IS NOT NULL THEN day END AS day, count(DISTINCT seq) AS feed_rows
FROM checked_feed
GROUP BY 1
