-- Uses the subqueries of raw_layer.sql.
SELECT path, element_index, activity_id,
       first(path) OVER copies AS winner_path,
       first(element_index) OVER copies AS winner_index,
       json_normalize(record) <> json_normalize(first(record) OVER copies) AS differs
FROM elements
WHERE category = 'activities' AND activity_id IS NOT NULL
WINDOW copies AS (PARTITION BY activity_id ORDER BY path DESC, element_index DESC)
QUALIFY row_number() OVER copies > 1
