-- Uses the subqueries of raw_layer.sql.
SELECT *, row_number() OVER (PARTITION BY account_id, category ORDER BY path) AS file_rank
FROM (
    SELECT path, category, account_id, day, strlen(content) AS size_bytes FROM json_files
    UNION ALL
    SELECT path, 'fit', account_id, day, octet_length(content) FROM zip_files
)
