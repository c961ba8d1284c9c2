-- Uses the subqueries of raw_layer.sql.
WITH versions AS (
    SELECT NULL::DATE AS batch_month, account_id, day, activity_id, json_normalize(record) AS value
    FROM stored_records WHERE category = 'activities'
    UNION ALL
    SELECT date_trunc('month', fetched_at)::DATE, account_id, day, activity_id, arg_max(json_normalize(record), seq)
    FROM listings GROUP BY ALL
),
compared AS (
    SELECT *, lag(value) OVER (PARTITION BY account_id, day, activity_id ORDER BY batch_month NULLS FIRST) AS before
    FROM versions
),
batches AS (
    SELECT date_trunc('month', fetched_at)::DATE AS batch_month,
           count(*) FILTER (activity_id IS NOT NULL AND day IS NOT NULL) AS valid_rows,
           count(*) FILTER (activity_id IS NULL OR day IS NULL) AS rejected_rows
    FROM checked_feed GROUP BY ALL
),
ledger AS (
    SELECT batch_month, valid_rows, rejected_rows,
           count(value) - count(before) AS inserted,
           count(*) FILTER (value <> before) AS updated,
           count(*) FILTER (value = before) AS unchanged
    FROM batches LEFT JOIN compared USING (batch_month) GROUP BY ALL
)
SELECT *,
       ((SELECT count(*) FROM versions WHERE batch_month IS NULL)
        + sum(inserted) OVER (ORDER BY batch_month))::BIGINT AS stored_keys
FROM ledger
