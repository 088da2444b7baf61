WITH RECURSIVE chain AS (
    SELECT DATE '2026-07-19' AS run_date, l.id AS location_id,
           coalesce(arg_max(p.projected_revenue, date), 2500.00) AS projected_revenue,
           coalesce(arg_max(p.projected_attendance, date), 150) AS projected_attendance,
           'base' AS origin
    FROM locations l LEFT JOIN daily_flash p ON p.location_id = l.id AND date < DATE '2026-07-20'
    GROUP BY l.id
    UNION ALL
    SELECT day, location_id,
           CASE how WHEN 'rolled' THEN revenue ELSE kept_revenue END::DECIMAL(10, 2),
           CASE how WHEN 'rolled' THEN attendance ELSE kept_attendance END::INTEGER,
           how
    FROM (
        SELECT c.run_date + 1 AS day, c.location_id,
               coalesce(s.projected_revenue, c.projected_revenue) AS kept_revenue,
               coalesce(s.projected_attendance, c.projected_attendance) AS kept_attendance,
               round(c.projected_revenue * coalesce(revenue_growth, 1.0), 2) AS revenue,
               trunc(c.projected_attendance * coalesce(attendance_growth, 1.0)) AS attendance,
               CASE WHEN s.id IS NOT NULL THEN 'stored'
                    WHEN abs(revenue) < 100000000 AND attendance BETWEEN -2147483648 AND 2147483647 THEN 'rolled'
                    ELSE 'held' END AS how
        FROM chain c
        LEFT JOIN daily_flash s ON s.location_id = c.location_id AND s.date = c.run_date + 1
        LEFT JOIN growth_factors g ON g.location_id = c.location_id AND g.run_date = c.run_date + 1
        WHERE c.run_date < DATE '2026-08-16'
    )
)
SELECT * FROM chain WHERE origin != 'base'
