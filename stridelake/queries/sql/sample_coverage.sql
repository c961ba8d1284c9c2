SELECT activity_id, account_id IS NOT NULL AS has_summary, account_id,
       coalesce(f.n, 0) AS fit_samples, coalesce(m.n, 0) AS metric_samples
FROM activities
FULL JOIN (SELECT activity_id, count(*) AS n FROM fit_records GROUP BY ALL) f USING (activity_id)
FULL JOIN (SELECT activity_id, count(*) AS n FROM activity_metrics GROUP BY ALL) m USING (activity_id)
WHERE account_id IS NULL OR f.n IS NULL OR m.n IS NULL
