WITH RECURSIVE starts AS (
    SELECT * FROM activities WHERE start_lat BETWEEN -90 AND 90 AND start_lon BETWEEN -180 AND 180
),
links AS (
    SELECT a.activity_id AS a, b.activity_id AS b
    FROM starts a JOIN starts b USING (account_id)
    WHERE 2 * 6371000 * asin(sqrt(least(1,
              pow(sin(radians(a.start_lat - b.start_lat) / 2), 2)
              + cos(radians(a.start_lat)) * cos(radians(b.start_lat)) * pow(sin(radians(a.start_lon - b.start_lon) / 2), 2)
          ))) <= 150
),
reached (origin, activity_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = activity_id
)
SELECT *, count(*) OVER (PARTITION BY place_id) AS place_size
FROM (SELECT activity_id, account_id, min(origin) AS place_id FROM reached JOIN starts USING (activity_id) GROUP BY ALL)
