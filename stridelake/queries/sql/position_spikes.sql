SELECT *, lead(speed_in_mps) OVER (PARTITION BY activity_id ORDER BY timestamp) AS speed_out_mps
FROM (
    SELECT activity_id, timestamp, position_lat, position_lon,
           2 * 6371000 * asin(sqrt(
               pow(sin(radians(position_lat - lag(position_lat) OVER in_time) / 2), 2)
               + cos(radians(position_lat)) * cos(radians(lag(position_lat) OVER in_time))
                 * pow(sin(radians(position_lon - lag(position_lon) OVER in_time) / 2), 2)
           )) / epoch(timestamp - lag(timestamp) OVER in_time) AS speed_in_mps
    FROM fit_records WHERE timestamp IS NOT NULL AND position_lat IS NOT NULL AND position_lon IS NOT NULL
    WINDOW in_time AS (PARTITION BY activity_id ORDER BY timestamp)
)
QUALIFY speed_in_mps > 50 AND speed_out_mps > 50
