-- Uses the subqueries of raw_layer.sql.
SELECT activity_id, metric_key, count(DISTINCT (path, element_index)) AS document_count
FROM (
    SELECT *, unnest(json_extract_string(record, '$.metricDescriptors[*].key')) AS metric_key,
           unnest(json_type(record, '$.metricDescriptors[*].key')) AS kind
    FROM elements
    WHERE category = 'activity_details' AND activity_id IS NOT NULL
)
WHERE kind = 'VARCHAR' AND metric_key NOT IN (
        'directTimestamp', 'sumDuration', 'sumElapsedDuration', 'sumMovingDuration', 'sumDistance',
        'sumAccumulatedPower', 'directHeartRate', 'directSpeed', 'directGradeAdjustedSpeed', 'directVerticalSpeed',
        'directPower', 'directDoubleCadence', 'directRunCadence', 'directBikeCadence', 'directFractionalCadence',
        'directStrideLength', 'directVerticalOscillation', 'directVerticalRatio', 'directGroundContactTime',
        'directGroundContactBalanceLeft', 'directRespirationRate', 'directBodyBattery', 'directAvailableStamina',
        'directPotentialStamina', 'directPerformanceCondition', 'directCaloriesBurnRate', 'directAirTemperature',
        'directElevation', 'directLatitude', 'directLongitude'
)
GROUP BY ALL
