SELECT location_name, pct AS revenue_variance_pct, anomaly_type FROM flagged WHERE date = DATE '2026-07-19'
