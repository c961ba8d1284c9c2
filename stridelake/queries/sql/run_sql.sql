SELECT activity_type, count(*) AS n,
       (row_number() OVER (ORDER BY count(*) DESC, activity_type NULLS LAST))::INT AS place
FROM activities
GROUP BY activity_type
