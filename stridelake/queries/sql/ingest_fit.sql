-- Uses the subqueries of raw_layer.sql.
SELECT account_id, day, activity_id, octet_length(content) AS size_bytes, sha256(content) AS sha256, is_new
FROM (
    SELECT account_id, day, activity_id, content, false AS is_new FROM zip_files WHERE activity_id IS NOT NULL
    UNION ALL
    SELECT account_id, day, activity_id, content, true FROM latest_listings JOIN first_downloads USING (activity_id)
)
QUALIFY row_number() OVER (PARTITION BY account_id, day, activity_id ORDER BY is_new) = 1
