-- Uses the subqueries of raw_layer.sql.
WITH documents AS (SELECT * FROM elements WHERE category = 'activity_details' AND activity_id IS NOT NULL),
descriptors AS (
    SELECT d.path, element_index, entry.key::INT AS place,
           entry.value ->> 'key' AS metric, (entry.value ->> 'metricsIndex')::BIGINT AS slot
    FROM documents d, json_each(record, '$.metricDescriptors') entry
    WHERE metric IN (
        'directTimestamp', 'sumDuration', 'sumElapsedDuration', 'sumMovingDuration', 'sumDistance',
        'sumAccumulatedPower', 'directHeartRate', 'directSpeed', 'directGradeAdjustedSpeed', 'directVerticalSpeed',
        'directPower', 'directDoubleCadence', 'directRunCadence', 'directBikeCadence', 'directFractionalCadence',
        'directStrideLength', 'directVerticalOscillation', 'directVerticalRatio', 'directGroundContactTime',
        'directGroundContactBalanceLeft', 'directRespirationRate', 'directBodyBattery', 'directAvailableStamina',
        'directPotentialStamina', 'directPerformanceCondition', 'directCaloriesBurnRate', 'directAirTemperature',
        'directElevation', 'directLatitude', 'directLongitude'
    )
    QUALIFY row_number() OVER (PARTITION BY d.path, element_index, slot ORDER BY place DESC) = 1
),
layouts AS (
    SELECT path, element_index, map(list(metric), list(CASE WHEN slot >= 0 THEN slot + 1 END)) AS slots
    FROM (SELECT path, element_index, metric, arg_max(slot, place) AS slot FROM descriptors GROUP BY ALL)
    GROUP BY ALL
),
samples AS (
    SELECT path, element_index, activity_id,
           unnest(range(json_array_length(record, '$.activityDetailMetrics')::BIGINT)) AS place,
           (unnest(json_extract(record, '$.activityDetailMetrics[*]')) -> 'metrics')::DOUBLE[] AS sample
    FROM documents
)
SELECT activity_id,
       epoch_ms(trunc(sample[slots['directTimestamp']])::BIGINT) AS timestamp,
       sample[slots['sumDuration']] AS duration_sec,
       sample[slots['sumElapsedDuration']] AS elapsed_duration_sec,
       sample[slots['sumMovingDuration']] AS moving_duration_sec,
       sample[slots['sumDistance']] AS distance_m,
       sample[slots['sumAccumulatedPower']] AS accumulated_power_w,
       sample[slots['directHeartRate']] AS heart_rate,
       sample[slots['directSpeed']] AS speed_mps,
       sample[slots['directGradeAdjustedSpeed']] AS grade_adjusted_speed_mps,
       sample[slots['directVerticalSpeed']] AS vertical_speed_mps,
       sample[slots['directPower']] AS power_w,
       sample[slots['directDoubleCadence']] AS cadence_spm,
       sample[slots['directRunCadence']] AS run_cadence_spm,
       sample[slots['directBikeCadence']] AS bike_cadence_rpm,
       sample[slots['directFractionalCadence']] AS fractional_cadence,
       sample[slots['directStrideLength']] AS stride_length_cm,
       sample[slots['directVerticalOscillation']] AS vertical_oscillation_cm,
       sample[slots['directVerticalRatio']] AS vertical_ratio,
       sample[slots['directGroundContactTime']] AS ground_contact_time_ms,
       sample[slots['directGroundContactBalanceLeft']] AS ground_contact_balance_left,
       sample[slots['directRespirationRate']] AS respiration_rate_brpm,
       sample[slots['directBodyBattery']] AS body_battery,
       sample[slots['directAvailableStamina']] AS available_stamina,
       sample[slots['directPotentialStamina']] AS potential_stamina,
       sample[slots['directPerformanceCondition']] AS performance_condition,
       sample[slots['directCaloriesBurnRate']] AS calories_burn_rate,
       sample[slots['directAirTemperature']] AS air_temperature_c,
       sample[slots['directElevation']] AS elevation_m,
       sample[slots['directLatitude']] AS position_lat,
       sample[slots['directLongitude']] AS position_lon,
       year(timestamp)::INT AS year,
       month(timestamp)::INT AS month
FROM samples LEFT JOIN layouts USING (path, element_index)
QUALIFY row_number() OVER (
    PARTITION BY activity_id, timestamp ORDER BY path DESC, element_index DESC, place DESC
) = 1
