SELECT activity_id, activity_type, distance_m,
       (SELECT avg(distance_m) FROM activities WHERE activity_type = a.activity_type) AS type_mean_m
FROM activities a
WHERE distance_m - type_mean_m > 0.001
