-- The factor is a whole number of 900000ths.
WITH days AS (SELECT *, unnest(range(90)) AS day FROM plan_baselines),
scaled AS (
    SELECT *, 900000 + (coalesce(drift, 0) * 10000)::HUGEINT * day AS factor,
           (base_revenue * 100)::HUGEINT * factor AS revenue
    FROM days
    WHERE location_id IS NOT NULL AND base_revenue IS NOT NULL AND base_attendance IS NOT NULL
)
SELECT baseline_id, location_id, DATE '2026-07-20' - 90 + day::INTEGER AS date,
       ((sign(revenue) * ((abs(revenue) + 450000) // 900000))::BIGINT * 0.01)::DECIMAL(18, 2) AS projected_revenue,
       (base_attendance * factor // 900000)::BIGINT AS projected_attendance
FROM scaled
