WITH points AS (
    SELECT *, lag(position_lat) OVER in_time AS lat_before, lag(position_lon) OVER in_time AS lon_before,
           first(position_lat) OVER in_time AS lat_first, first(position_lon) OVER in_time AS lon_first
    FROM fit_records WHERE timestamp IS NOT NULL AND position_lat IS NOT NULL AND position_lon IS NOT NULL
    WINDOW in_time AS (PARTITION BY activity_id ORDER BY timestamp)
),
measured AS (
    SELECT *, list_transform([[lat_before, lon_before], [lat_first, lon_first]], lambda p: 2 * 6371000 * asin(sqrt(
                  pow(sin(radians(position_lat - p[1]) / 2), 2)
                  + cos(radians(position_lat)) * cos(radians(p[1])) * pow(sin(radians(position_lon - p[2]) / 2), 2)
              ))) AS metres
    FROM points
)
SELECT activity_id, count(*) AS point_count, coalesce(sum(metres[1]), 0) AS length_m,
       min(position_lat) AS min_lat, max(position_lat) AS max_lat,
       min(position_lon) AS min_lon, max(position_lon) AS max_lon,
       length_m >= 1000 AND arg_max(metres[2], timestamp) <= 200 AS is_loop
FROM measured
GROUP BY activity_id
