SELECT date, location_id, anomaly_type, location_name || ': ' || pct || '% (' || anomaly_type || ')' AS message
FROM feed_pairs
WHERE anomaly_type IS NOT NULL
