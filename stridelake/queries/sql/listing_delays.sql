-- Uses the subqueries of raw_layer.sql.
SELECT delay_days, count(*) AS activity_count,
       sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS share_listed
FROM (SELECT (min(fetched_at)::DATE - day)::INT AS delay_days FROM listings GROUP BY account_id, day, activity_id)
GROUP BY delay_days
