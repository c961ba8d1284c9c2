-- Uses the subqueries of raw_layer.sql.
SELECT seq, account_id, activity_id, day,
       CASE WHEN record IS NULL THEN 'bad_json'
            WHEN activity_id IS NULL THEN 'no_id'
            WHEN day IS NULL THEN 'bad_day' END AS reject_reason,
       count(*) AS deliveries
FROM checked_feed
GROUP BY ALL
