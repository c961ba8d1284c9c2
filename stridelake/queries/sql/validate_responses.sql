SELECT response_id, activity_id,
       CASE WHEN record IS NULL THEN 'bad_json'
            WHEN stated_id IS NULL THEN 'no_id'
            WHEN stated_id <> activity_id THEN 'wrong_id' END AS reject_reason,
       count(*) AS deliveries
FROM (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS record,
           CASE WHEN json_type(record, '$.activityId') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(record ->> '$.activityId' AS BIGINT) END AS stated_id
    FROM detail_responses
)
GROUP BY ALL
