-- Uses the subqueries of raw_layer.sql.
SELECT account_id, day, activity_id,
       CASE WHEN json_type(after, '$.activityName') = 'VARCHAR' THEN after ->> '$.activityName' END AS activity_name,
       CASE WHEN regexp_full_match(after ->> '$.distance', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN (after ->> '$.distance')::DOUBLE END AS distance_m,
       len(json_keys(after))::INT AS field_count
FROM landings
WHERE category = 'activities'
