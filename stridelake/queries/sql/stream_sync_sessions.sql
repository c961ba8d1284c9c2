-- Uses the subqueries of raw_layer.sql.
WITH steps AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY account_id ORDER BY fetched_at) AS gap
    FROM (SELECT DISTINCT seq, account_id, fetched_at, activity_id IS NULL OR day IS NULL AS rejected FROM checked_feed)
)
SELECT account_id, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, count(*) AS row_count,
       count(*) FILTER (rejected) AS rejected_rows
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTES) OVER (PARTITION BY account_id ORDER BY fetched_at) AS session_no
    FROM steps
)
GROUP BY account_id, session_no
