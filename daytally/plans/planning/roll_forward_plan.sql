WITH grown AS (
    SELECT l.id AS location_id, p.date AS base_date,
           round(coalesce(projected_revenue, 2500.00) * coalesce(revenue_growth, 1.0), 2) AS revenue,
           trunc(coalesce(projected_attendance, 150) * coalesce(attendance_growth, 1.0)) AS attendance,
           abs(revenue) < 100000000 AND attendance BETWEEN -2147483648 AND 2147483647 AS fits
    FROM locations l
    LEFT JOIN newest_plan p ON p.location_id = l.id
    LEFT JOIN growth_factors g ON g.location_id = l.id AND run_date = DATE '2026-07-20'
)
SELECT g.location_id, base_date, fits AND s.id IS NULL AS inserted,
       coalesce(s.projected_revenue, CASE WHEN fits THEN revenue END)::DECIMAL(10, 2) AS projected_revenue,
       coalesce(s.projected_attendance, CASE WHEN fits THEN attendance END)::INTEGER AS projected_attendance
FROM grown g LEFT JOIN daily_flash s ON s.location_id = g.location_id AND s.date = DATE '2026-07-20'
