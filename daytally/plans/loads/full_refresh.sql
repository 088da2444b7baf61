WITH facts AS (
    SELECT * FROM messages
    WHERE date IS NOT NULL AND attendance IS NOT NULL AND abs(revenue) < 100000000
    QUALIFY row_number() OVER (PARTITION BY feed, date, location_id ORDER BY received_at, feed_id) = 1
)
SELECT row_number() OVER (ORDER BY l.location_id) AS id, name, city,
       (SELECT count(*) FROM members m WHERE m.location_id = l.location_id) AS member_rows,
       count(*) FILTER (feed = 'flash_feed') AS flash_rows,
       count(*) FILTER (feed = 'actuals_feed') AS actual_rows,
       coalesce(sum(revenue) FILTER (feed = 'flash_feed'), 0)::DECIMAL(28, 2) AS projected_total,
       coalesce(sum(revenue) FILTER (feed = 'actuals_feed'), 0)::DECIMAL(28, 2) AS actual_total
FROM register_entries l LEFT JOIN facts f ON f.location_id = l.location_id
GROUP BY l.location_id, name, city
