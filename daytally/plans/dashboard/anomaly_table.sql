SELECT date, location_name, projected_revenue, actual_revenue, pct AS revenue_variance_pct, anomaly_type
FROM flagged
