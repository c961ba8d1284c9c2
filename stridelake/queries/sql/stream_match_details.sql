-- Uses the subqueries of raw_layer.sql.
SELECT DISTINCT seq, response_id, l.activity_id,
       (epoch_us(r.fetched_at) - epoch_us(l.fetched_at)) // 1000000 AS wait_sec
FROM listings l
LEFT JOIN usable_responses r
  ON r.activity_id = l.activity_id AND r.fetched_at BETWEEN l.fetched_at AND l.fetched_at + INTERVAL 1 HOUR
