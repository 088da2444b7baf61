WITH due AS (
    SELECT location_id, min(date) + unnest(range(DATE '2026-07-19' - min(date) + 1))::INTEGER AS date
    FROM stored
    WHERE location_id IN (SELECT id FROM locations)
    GROUP BY location_id
),
missing AS (
    SELECT *, date - row_number() OVER (PARTITION BY table_name, location_id ORDER BY date)::INTEGER AS run
    FROM (SELECT *, unnest(['daily_flash', 'daily_actuals']) AS table_name FROM due)
    ANTI JOIN stored USING (table_name, location_id, date)
)
SELECT table_name, location_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days
FROM missing
GROUP BY table_name, location_id, run
