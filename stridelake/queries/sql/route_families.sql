WITH RECURSIVE cells AS (
    SELECT *, count(*) OVER (PARTITION BY activity_id) AS cell_count
    FROM (
        SELECT DISTINCT activity_id, floor(position_lat * 1000) AS north, floor(position_lon * 1000) AS east
        FROM fit_records WHERE position_lat IS NOT NULL AND position_lon IS NOT NULL
    )
    QUALIFY cell_count >= 10
),
links AS (
    SELECT a.activity_id AS a, b.activity_id AS b
    FROM cells a JOIN cells b USING (north, east)
    GROUP BY a.activity_id, b.activity_id, a.cell_count, b.cell_count
    HAVING count(*) * 2 >= a.cell_count + b.cell_count - count(*)
),
reached (origin, activity_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = activity_id
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT activity_id, cell_count, min(origin) AS family_id FROM reached JOIN cells USING (activity_id) GROUP BY ALL)
