-- Uses the subqueries of raw_layer.sql.
WITH fields AS (
    SELECT day, field.key AS field_name,
           CASE field.type WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                           WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN NULL ELSE 'number' END AS kind
    FROM (SELECT * FROM elements WHERE category = 'activities'), json_each(record) field
)
SELECT field_name, count(*) AS present_count, count(*) - count(kind) AS null_count,
       (SELECT count(*) FROM elements WHERE category = 'activities') - count(*) AS absent_count,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds,
       min(day) AS first_day, max(day) AS last_day
FROM fields
GROUP BY field_name
