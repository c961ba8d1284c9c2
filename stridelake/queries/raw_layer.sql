-- Named subqueries that every statement in sql/ may use.
feed_objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS record
    FROM activity_feed
),
checked_feed AS (
    SELECT *,
           CASE WHEN json_type(record, '$.activityId') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(record ->> '$.activityId' AS BIGINT) END AS activity_id,
           CASE WHEN regexp_full_match(left(record ->> '$.startTimeLocal', 10), '\d{4}-\d\d?-\d\d?')
                THEN try_strptime(left(record ->> '$.startTimeLocal', 10), '%Y-%m-%d')::DATE END AS day
    FROM feed_objects
),
listings AS (
    SELECT * FROM checked_feed WHERE activity_id IS NOT NULL AND day IS NOT NULL
),
latest_listings AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY account_id, day, activity_id ORDER BY seq DESC) = 1
),
usable_responses AS (
    SELECT * FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS record FROM detail_responses
    )
    WHERE json_type(record, '$.activityId') IN ('BIGINT', 'UBIGINT')
      AND try_cast(record ->> '$.activityId' AS BIGINT) = activity_id
),
latest_responses AS (
    SELECT * FROM usable_responses
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY response_id DESC) = 1
),
first_downloads AS (
    SELECT * FROM fit_downloads WHERE content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY download_id) = 1
),
json_files AS (
    SELECT *, strptime(regexp_extract(path, 'year=.*day=\d\d'), 'year=%Y/month=%m/day=%d')::DATE AS day
    FROM (
        SELECT 'activities' AS category, * FROM summary_files
        UNION ALL
        SELECT 'activity_details', * FROM detail_files
    )
    WHERE path LIKE '%.json'
),
elements AS (
    SELECT *,
           CASE WHEN json_type(record, '$.activityId') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(record ->> '$.activityId' AS BIGINT) END AS activity_id
    FROM (
        SELECT category, path, account_id, day, modified_at,
               unnest(range(json_array_length(content)::BIGINT))::INT AS element_index,
               unnest(json_extract(content, '$[*]')) AS record
        FROM json_files
    )
),
stored_records AS (
    SELECT * FROM elements WHERE activity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY path, activity_id ORDER BY element_index DESC) = 1
),
zip_files AS (
    SELECT *,
           strptime(regexp_extract(path, 'year=.*day=\d\d'), 'year=%Y/month=%m/day=%d')::DATE AS day,
           try_cast(regexp_extract(path, '/([1-9]\d{0,17})\.zip$', 1) AS BIGINT) AS activity_id
    FROM fit_files
    WHERE path LIKE '%.zip'
),
-- Every key that is held once the whole feed has landed, with its record before and after.
landings AS (
    SELECT category, account_id, day, activity_id,
           old.record AS before, coalesce(new.record, old.record) AS after
    FROM (
        SELECT category, account_id, day, activity_id, record FROM stored_records
        UNION ALL
        SELECT 'fit', account_id, day, activity_id, '{}'::JSON FROM zip_files WHERE activity_id IS NOT NULL
    ) old
    FULL JOIN (
        SELECT 'activities' AS category, account_id, day, activity_id, record FROM latest_listings
        UNION ALL
        SELECT 'activity_details', account_id, day, activity_id, r.record
        FROM latest_listings JOIN latest_responses r USING (activity_id)
        UNION ALL
        SELECT 'fit', account_id, day, activity_id, '{}'::JSON
        FROM latest_listings JOIN first_downloads USING (activity_id)
    ) new USING (category, account_id, day, activity_id)
),
typed_summaries AS (
    SELECT path, element_index, day, modified_at, activity_id,
           CASE WHEN json_type(record, '$.activityType.typeKey') = 'VARCHAR'
                THEN record ->> '$.activityType.typeKey' END AS activity_type,
           CASE WHEN regexp_full_match(record ->> '$.startTimeLocal', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(record ->> '$.startTimeLocal', '%Y-%m-%d %H:%M:%S') END AS start_time_local,
           CASE WHEN regexp_full_match(record ->> '$.startTimeGMT', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(record ->> '$.startTimeGMT', '%Y-%m-%d %H:%M:%S') END AS start_time_utc,
           (record ->> '$.duration')::DOUBLE AS duration_sec,
           (record ->> '$.distance')::DOUBLE AS distance_m,
           (record ->> '$.averageHR')::DOUBLE AS avg_hr,
           (record ->> '$.maxHR')::DOUBLE AS max_hr,
           (record ->> '$.calories')::DOUBLE AS calories,
           (record ->> '$.elevationGain')::DOUBLE AS elevation_gain_m,
           (record ->> '$.elevationLoss')::DOUBLE AS elevation_loss_m,
           (record ->> '$.startLatitude')::DOUBLE AS start_lat,
           (record ->> '$.startLongitude')::DOUBLE AS start_lon,
           year(start_time_local)::INT AS year,
           month(start_time_local)::INT AS month,
           account_id
    FROM elements
    WHERE category = 'activities'
)
