WITH named AS (SELECT *, CASE feed WHEN 'flash_feed' THEN 'projected' ELSE 'actual' END AS side FROM messages)
SELECT feed AS table_name, feed_id, 'date' AS column_name, 'not_null' AS rule FROM named WHERE date IS NULL
UNION SELECT feed, feed_id, 'location_id', 'not_null' FROM named WHERE location_id IS NULL
UNION SELECT feed, feed_id, 'location_id', 'reference' FROM named
      WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations)
UNION SELECT feed, feed_id, side || '_revenue', 'not_null' FROM named WHERE revenue IS NULL
UNION SELECT feed, feed_id, side || '_revenue', 'range' FROM named WHERE abs(revenue) >= 100000000
UNION SELECT feed, feed_id, side || '_attendance', 'not_null' FROM named WHERE attendance IS NULL
UNION SELECT 'location_feed', feed_id, 'location_id', 'not_null' FROM location_feed WHERE location_id IS NULL
UNION SELECT 'location_feed', feed_id, 'name', 'not_null' FROM location_feed WHERE name IS NULL
UNION SELECT 'location_feed', feed_id, 'name', 'length' FROM location_feed WHERE length(name) > 100
UNION SELECT 'location_feed', feed_id, 'city', 'not_null' FROM location_feed WHERE city IS NULL
UNION SELECT 'location_feed', feed_id, 'city', 'length' FROM location_feed WHERE length(city) > 100
