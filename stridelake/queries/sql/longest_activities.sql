SELECT (row_number() OVER (ORDER BY distance_m DESC, activity_id))::INT AS place,
       activity_id, account_id, activity_type, start_time_local, distance_m
FROM activities
WHERE distance_m IS NOT NULL
QUALIFY place <= 10
