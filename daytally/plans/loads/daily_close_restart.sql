SELECT table_name, date, location_id, revenue, attendance,
       CASE WHEN received_at IS NULL THEN 0 WHEN table_name = 'daily_flash' THEN 1 ELSE 2 END AS attempt
FROM merged
WHERE date = DATE '2026-07-22'
