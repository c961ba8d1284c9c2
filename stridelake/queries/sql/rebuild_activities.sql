-- Uses the subqueries of raw_layer.sql.
SELECT * EXCLUDE (path, element_index, day, modified_at)
FROM typed_summaries
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY path DESC, element_index DESC) = 1
