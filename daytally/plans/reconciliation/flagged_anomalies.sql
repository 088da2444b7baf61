SELECT date, location_id, location_name,
       projected_revenue, actual_revenue, revenue_variance, pct AS revenue_variance_pct, anomaly_type
FROM flagged
