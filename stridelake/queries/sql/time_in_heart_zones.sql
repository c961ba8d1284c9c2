SELECT activity_id, zone_id, zone_name, count(*) AS sample_count,
       sum(CASE WHEN gap <= 30 THEN gap ELSE 0 END)::BIGINT AS seconds_in_zone
FROM (
    SELECT *, epoch(lead(timestamp) OVER (PARTITION BY activity_id ORDER BY timestamp) - timestamp) AS gap
    FROM fit_records WHERE timestamp IS NOT NULL
)
LEFT JOIN heart_zones ON heart_rate >= low_bpm AND (high_bpm IS NULL OR heart_rate < high_bpm)
WHERE heart_rate > 0
GROUP BY ALL
