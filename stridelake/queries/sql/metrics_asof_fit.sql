SELECT m.activity_id, m.timestamp, m.heart_rate, f.timestamp AS fit_timestamp, f.heart_rate AS fit_heart_rate,
       f.power AS fit_power, epoch_ms(m.timestamp) - epoch_ms(f.timestamp) AS lag_ms
FROM activity_metrics m
ASOF LEFT JOIN fit_records f ON m.activity_id = f.activity_id AND m.timestamp >= f.timestamp
