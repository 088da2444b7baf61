SELECT 'locations' AS table_name, count(*) AS row_count, count(DISTINCT id) AS location_count,
       NULL::DATE AS first_date, NULL::DATE AS last_date
FROM locations
UNION ALL SELECT 'members', count(*), count(DISTINCT location_id), min(join_date), max(join_date) FROM members
UNION ALL SELECT 'daily_flash', count(*), count(DISTINCT location_id), min(date), max(date) FROM daily_flash
UNION ALL SELECT 'daily_actuals', count(*), count(DISTINCT location_id), min(date), max(date) FROM daily_actuals
