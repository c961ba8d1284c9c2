-- Uses the subqueries of raw_layer.sql.
WITH compared AS (
    SELECT *, lag(value) OVER (PARTITION BY activity_id ORDER BY seq) AS before
    FROM (SELECT DISTINCT activity_id, seq, fetched_at, json_normalize(record) AS value FROM listings)
),
numbered AS (
    SELECT *, count(*) FILTER (value IS DISTINCT FROM before) OVER (PARTITION BY activity_id ORDER BY seq) AS version_no
    FROM compared
),
versions AS (
    SELECT activity_id, version_no, min(seq) AS first_seq, arg_min(fetched_at, seq) AS valid_from,
           count(*) AS listings, any_value(value)::JSON::MAP(VARCHAR, JSON) AS fields
    FROM numbered GROUP BY ALL
)
SELECT activity_id, version_no::INT AS version_no, first_seq, valid_from, valid_to, listings,
       list_sort(list_filter(
           list_distinct(map_keys(fields) || map_keys(old_fields)),
           lambda name: map_extract(fields, name) IS DISTINCT FROM map_extract(old_fields, name)
       )) AS changed_fields
FROM (
    SELECT *, lead(valid_from) OVER history AS valid_to, coalesce(lag(fields) OVER history, fields) AS old_fields
    FROM versions
    WINDOW history AS (PARTITION BY activity_id ORDER BY version_no)
)
