SELECT account_id, floor(speed_mps * 2) / 2 AS band_mps, count(*) AS sample_count,
       count(DISTINCT activity_id) AS activity_count,
       avg(stride_length_cm) AS stride_length_cm, avg(cadence_spm) AS cadence_spm,
       avg(vertical_oscillation_cm) AS vertical_oscillation_cm, avg(ground_contact_time_ms) AS ground_contact_time_ms
FROM activity_metrics m JOIN activities USING (activity_id)
WHERE speed_mps > 0 AND m.stride_length_cm IS NOT NULL
GROUP BY ALL
