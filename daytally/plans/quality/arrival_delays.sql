WITH delays AS (
    SELECT location_id, received_on - date AS delay,
           count(*) OVER (PARTITION BY location_id ORDER BY received_on - date) AS not_later,
           count(*) OVER (PARTITION BY location_id) AS days
    FROM first_messages
    WHERE feed = 'actuals_feed'
)
SELECT location_id, count(*) AS reported_days, count(*) FILTER (delay > 1) AS late_days,
       min(delay) FILTER (100 * not_later >= 95 * days) AS p95_delay, max(delay) AS max_delay
FROM delays
GROUP BY location_id
