SELECT location_id, count(*) AS row_estimate, (SELECT count(location_id) FROM actuals_feed) AS total_rows
FROM actuals_feed
WHERE location_id IS NOT NULL
GROUP BY location_id
HAVING 50 * count(*) >= (SELECT count(location_id) FROM actuals_feed)
