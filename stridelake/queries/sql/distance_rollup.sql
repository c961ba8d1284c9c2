SELECT (grouping(activity_type) + grouping(year) + grouping(month))::INT AS rollup_level, activity_type, year, month,
       count(*) AS activity_count, count(DISTINCT account_id) AS account_count,
       sum(distance_m) AS distance_m, sum(duration_sec) AS duration_sec
FROM activities
GROUP BY ROLLUP (activity_type, year, month)
