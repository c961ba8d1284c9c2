-- Uses the subqueries of raw_layer.sql.
WITH first_run AS (
    SELECT category,
           count(after) - count(before) AS keys_added,
           count(*) FILTER (json_normalize(before) <> json_normalize(after)) AS keys_replaced,
           count(after) AS stored_keys
    FROM (VALUES ('activities'), ('activity_details'), ('fit')) categories (category)
    LEFT JOIN landings USING (category)
    GROUP BY category
)
SELECT 1 AS run, * FROM first_run
UNION ALL
SELECT 2, category, 0, 0, stored_keys FROM first_run
