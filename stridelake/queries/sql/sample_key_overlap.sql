WITH f AS (SELECT activity_id, timestamp FROM fit_records),
m AS (SELECT activity_id, timestamp FROM activity_metrics)
SELECT activity_id, count(*) FILTER (side = 'both') AS in_both, count(*) FILTER (side = 'fit') AS only_fit,
       count(*) FILTER (side = 'metrics') AS only_metrics, count(*) AS in_either
FROM (
    SELECT *, 'both' AS side FROM (FROM f INTERSECT FROM m)
    UNION ALL
    SELECT *, 'fit' FROM (FROM f EXCEPT FROM m)
    UNION ALL
    SELECT *, 'metrics' FROM (FROM m EXCEPT FROM f)
)
GROUP BY ALL
