-- Uses the subqueries of raw_layer.sql.
SELECT account_id, day, count(*) AS activity_count,
       sum(CASE WHEN regexp_full_match(record ->> '$.distance', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN (record ->> '$.distance')::DOUBLE ELSE 0 END) AS distance_m,
       sum(CASE WHEN regexp_full_match(record ->> '$.duration', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN (record ->> '$.duration')::DOUBLE ELSE 0 END) AS duration_sec
FROM (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY seq DESC) = 1)
GROUP BY ALL
