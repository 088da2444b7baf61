SELECT l.id AS location_id, date AS base_date,
       coalesce(p.projected_revenue, 2500.00) AS projected_revenue,
       coalesce(p.projected_attendance, 150) AS projected_attendance
FROM locations l LEFT JOIN newest_plan p ON p.location_id = l.id
