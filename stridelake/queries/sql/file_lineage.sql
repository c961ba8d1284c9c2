-- Uses the subqueries of raw_layer.sql.
SELECT DISTINCT path, activity_id,
       first_value(year) OVER last_first AS year, first_value(month) OVER last_first AS month
FROM typed_summaries
WINDOW last_first AS (PARTITION BY activity_id ORDER BY path DESC, element_index DESC)
