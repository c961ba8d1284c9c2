SELECT activity_type, sensor, pct, len(sorted) AS value_count, sorted[(len(sorted) * pct + 99) // 100] AS estimate
FROM (
    SELECT activity_type, sensor, list(value ORDER BY value) AS sorted, unnest([5, 50, 95, 99]) AS pct
    FROM (
        SELECT activity_type, unnest(['heart_rate', 'speed', 'power']) AS sensor,
               unnest([heart_rate, speed, power]) AS value
        FROM fit_records LEFT JOIN activities USING (activity_id)
    )
    WHERE value > 0
    GROUP BY activity_type, sensor
)
