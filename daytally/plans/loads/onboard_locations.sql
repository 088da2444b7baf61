WITH chain AS (
    SELECT id AS location_id, name, city, false AS is_new FROM locations
    UNION ALL
    SELECT location_id, name, city, true FROM register_entries
    WHERE location_id NOT IN (SELECT id FROM locations)
)
SELECT location_id, name, city, is_new,
       coalesce(projected_revenue, 2500.00) AS base_revenue,
       coalesce(projected_attendance, 150) AS base_attendance
FROM chain LEFT JOIN newest_plan USING (location_id)
