SELECT location_id, count(*) AS days,
       regr_intercept(actual_revenue, x) AS base_revenue, regr_slope(actual_revenue, x) AS revenue_per_day,
       regr_intercept(actual_attendance, x) AS base_attendance,
       regr_slope(actual_attendance, x) AS attendance_per_day
FROM (SELECT *, date - DATE '2026-01-01' AS x FROM daily_actuals WHERE actual_revenue > 0)
GROUP BY location_id
HAVING count(*) >= 2
