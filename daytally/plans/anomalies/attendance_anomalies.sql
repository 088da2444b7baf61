SELECT date, location_id, projected_attendance, actual_attendance, attendance_pct AS attendance_variance_pct,
       CASE WHEN attendance_pct > 0 THEN 'over_projection' ELSE 'under_projection' END AS anomaly_type,
       pairs.anomaly_type IS NOT NULL AS revenue_flagged
FROM pairs
WHERE abs(attendance_pct) >= 15
