-- Uses the subqueries of raw_layer.sql.
SELECT category, account_id, day, activity_id,
       CASE category WHEN 'activities' THEN seq WHEN 'activity_details' THEN response_id END AS confirmed_by
FROM landings
JOIN latest_listings USING (account_id, day, activity_id)
LEFT JOIN latest_responses USING (activity_id)
WHERE json_normalize(before) = json_normalize(after)
