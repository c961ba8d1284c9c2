-- Uses the subqueries of raw_layer.sql.
SELECT account_id, day, activity_id, response_id, download_id
FROM latest_listings
LEFT JOIN latest_responses USING (activity_id)
LEFT JOIN first_downloads USING (activity_id)
