SELECT activity_type, metric, count(value) AS value_count, count(*) - count(value) AS null_count,
       count(DISTINCT activity_id) FILTER (value IS NOT NULL) AS activity_count,
       min(value) AS min_value, max(value) AS max_value
FROM (
    FROM activity_metrics
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (activity_id, timestamp, year, month))))
)
LEFT JOIN activities USING (activity_id)
GROUP BY ALL
