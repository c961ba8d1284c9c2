-- Uses the subqueries of raw_layer.sql.
SELECT account_id, day, activity_id,
       coalesce(json_array_length(after, '$.metricDescriptors'), 0)::INT AS descriptor_count,
       coalesce(json_array_length(after, '$.activityDetailMetrics'), 0)::INT AS sample_count,
       (after -> '$.activityDetailMetrics[0].metrics')::DOUBLE[] AS first_sample
FROM landings
WHERE category = 'activity_details'
