SELECT activity_id, strftime(start_time_local, '%G-W%V') AS week_label,
       strftime(start_time_local, '%a') AS weekday_name,
       coalesce(replace(activity_type, '_', ' '), 'unknown') AS sport,
       printf('%d:%02d:%02d', whole_sec // 3600, whole_sec // 60 % 60, whole_sec % 60) AS duration_text,
       printf('%d:%02d', pace // 60, pace % 60) AS pace_text,
       trunc(epoch(start_time_local - start_time_utc) / 60)::BIGINT AS utc_offset_min
FROM (
    SELECT *, CASE WHEN duration_sec >= 0 THEN floor(duration_sec)::BIGINT END AS whole_sec,
           CASE WHEN duration_sec > 0 AND distance_m > 0 THEN floor(duration_sec * 1000 / distance_m)::BIGINT END AS pace
    FROM activities
)
