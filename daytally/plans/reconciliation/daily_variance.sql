SELECT date, location_id, location_name,
       projected_revenue, actual_revenue, revenue_variance, pct AS revenue_variance_pct,
       projected_attendance, actual_attendance, attendance_variance, attendance_pct AS attendance_variance_pct
FROM pairs
