SELECT l.id AS location_id, max(date) AS base_date,
       coalesce(arg_max(revenue, date), 2500.00) AS projected_revenue,
       coalesce(arg_max(attendance, date), 150) AS projected_attendance
FROM locations l LEFT JOIN first_messages m ON m.location_id = l.id AND feed = 'flash_feed'
GROUP BY l.id
