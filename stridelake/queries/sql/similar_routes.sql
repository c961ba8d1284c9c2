WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY activity_id) AS cell_count
    FROM (
        SELECT DISTINCT activity_id, floor(position_lat * 1000) AS north, floor(position_lon * 1000) AS east
        FROM fit_records WHERE position_lat IS NOT NULL AND position_lon IS NOT NULL
    )
    QUALIFY cell_count >= 10
)
SELECT a.activity_id AS activity_a, b.activity_id AS activity_b, count(*) AS shared_cells,
       count(*) / (a.cell_count + b.cell_count - count(*)) AS similarity
FROM cells a JOIN cells b USING (north, east)
WHERE a.activity_id < b.activity_id
GROUP BY a.activity_id, b.activity_id, a.cell_count, b.cell_count
HAVING count(*) * 5 >= (a.cell_count + b.cell_count - count(*)) * 3
