WITH counting AS (
    SELECT id AS location_id, name, city, NULL::TIMESTAMPTZ AS valid_from FROM locations
    UNION ALL
    (SELECT location_id, name, city, received_at FROM location_feed
     WHERE location_id IS NOT NULL AND length(name) <= 100 AND length(city) <= 100
     QUALIFY row_number() OVER (PARTITION BY location_id, received_at ORDER BY feed_id DESC) = 1)
),
opening AS (
    SELECT * FROM counting
    QUALIFY [name, city]
        IS DISTINCT FROM lag([name, city]) OVER (PARTITION BY location_id ORDER BY valid_from NULLS FIRST)
)
SELECT location_id, (row_number() OVER timeline)::INTEGER AS version, name, city, valid_from,
       lead(valid_from) OVER timeline AS valid_to
FROM opening
WINDOW timeline AS (PARTITION BY location_id ORDER BY valid_from NULLS FIRST)
