WITH swept AS (
    SELECT *, max(epoch_us(start_time_utc) + ceil(duration_sec)::HUGEINT * 1000000) OVER (
                  PARTITION BY account_id ORDER BY start_time_utc, activity_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS busy_until
    FROM activities WHERE start_time_utc IS NOT NULL AND duration_sec > 0
),
grouped AS (
    SELECT *, count(*) FILTER (epoch_us(start_time_utc) >= busy_until)
              OVER (PARTITION BY account_id ORDER BY start_time_utc, activity_id) AS group_no
    FROM swept
)
SELECT activity_id, account_id, min(activity_id) OVER members AS group_id, count(*) OVER members AS group_size,
       row_number() OVER (PARTITION BY account_id, group_no ORDER BY duration_sec DESC, activity_id) = 1 AS is_primary
FROM grouped
WINDOW members AS (PARTITION BY account_id, group_no)
QUALIFY group_size > 1
