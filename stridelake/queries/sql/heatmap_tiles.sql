SELECT zoom, floor((position_lon + 180) / 360 * pow(2, zoom))::INT AS tile_x,
       floor((1 - asinh(tan(radians(position_lat))) / pi()) / 2 * pow(2, zoom))::INT AS tile_y,
       count(*) AS sample_count, count(DISTINCT activity_id) AS activity_count
FROM (SELECT *, unnest([10, 13, 16]) AS zoom FROM fit_records)
WHERE position_lat BETWEEN -85 AND 85 AND position_lon >= -180 AND position_lon < 180
GROUP BY ALL
