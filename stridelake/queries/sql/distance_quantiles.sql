SELECT activity_type, count(*) AS activity_count,
       quantile_cont(distance_m, 0.25) AS p25_m, quantile_cont(distance_m, 0.5) AS median_m,
       quantile_cont(distance_m, 0.75) AS p75_m, quantile_cont(distance_m, 0.95) AS p95_m,
       avg(distance_m) AS mean_m
FROM activities
WHERE distance_m > 0
GROUP BY ALL
HAVING count(*) >= 5
