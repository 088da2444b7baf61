SELECT (SELECT coalesce(max(id), 0) FROM daily_flash) + row_number() OVER (ORDER BY date, location_id) AS id,
       date, location_id
FROM merged
WHERE feed = 'flash_feed'
