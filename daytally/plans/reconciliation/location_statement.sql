WITH chosen AS (SELECT id AS location_id, name AS location_name FROM locations ORDER BY id LIMIT 1),
own AS (
    SELECT * FROM stored JOIN chosen USING (location_id)
    QUALIFY row_number() OVER (PARTITION BY table_name, date ORDER BY id) = 1
),
days AS (
    SELECT location_id, location_name, first_date + unnest(range(last_date - first_date + 1))::INTEGER AS date
    FROM (SELECT location_id, location_name, min(date) AS first_date, max(date) AS last_date FROM own GROUP BY ALL)
)
SELECT d.date, d.location_id, d.location_name,
       CASE WHEN p.id IS NOT NULL AND a.id IS NOT NULL THEN 'matched' WHEN p.id IS NOT NULL THEN 'no_actual'
            WHEN a.id IS NOT NULL THEN 'no_projection' ELSE 'no_rows' END AS status,
       p.revenue AS projected_revenue, a.revenue AS actual_revenue,
       p.attendance AS projected_attendance, a.attendance AS actual_attendance,
       (SELECT min(pct) FROM pairs v
        WHERE (v.date, v.location_id, v.projected_revenue, v.actual_revenue)
            = (d.date, d.location_id, p.revenue, a.revenue)
       ) AS revenue_variance_pct,
       d.date IS NOT DISTINCT FROM max(p.date) OVER () AS is_newest_plan
FROM days d
LEFT JOIN own p ON p.date = d.date AND p.table_name = 'daily_flash'
LEFT JOIN own a ON a.date = d.date AND a.table_name = 'daily_actuals'
