WITH wanted AS (
    SELECT id AS location_id,
           unnest((SELECT list(DISTINCT run_date) FROM growth_rates WHERE run_date IS NOT NULL)) AS run_date
    FROM locations
)
SELECT w.run_date, w.location_id, p.date AS base_date,
       round(coalesce(p.projected_revenue, 2500.00) * coalesce(revenue_growth, 1.0), 2)::DECIMAL(18, 2)
           AS projected_revenue,
       trunc(coalesce(p.projected_attendance, 150) * coalesce(attendance_growth, 1.0))::BIGINT
           AS projected_attendance
FROM wanted w
ASOF LEFT JOIN daily_flash p ON p.location_id = w.location_id AND w.run_date > p.date
LEFT JOIN growth_factors g ON g.location_id = w.location_id AND g.run_date = w.run_date
