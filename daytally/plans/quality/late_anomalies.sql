SELECT date, location_id, completed_at, pct AS revenue_variance_pct, anomaly_type
FROM feed_pairs
WHERE anomaly_type IS NOT NULL AND completed_at > deadline
