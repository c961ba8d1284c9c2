-- Uses the subqueries of raw_layer.sql.
SELECT account_id, day, activity_id, seq, fetched_at,
       CASE WHEN json_type(record, '$.activityName') = 'VARCHAR' THEN record ->> '$.activityName' END AS activity_name,
       len(json_keys(record))::INT AS field_count
FROM latest_listings
