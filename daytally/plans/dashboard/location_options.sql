SELECT 0::BIGINT AS position, 'All locations' AS label
UNION ALL
SELECT row_number() OVER (ORDER BY location_name), location_name FROM pairs GROUP BY location_name
