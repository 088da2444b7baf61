SELECT date, location_id, projected_revenue, actual_revenue, pct AS revenue_variance_pct, attendance_variance
FROM feed_pairs
