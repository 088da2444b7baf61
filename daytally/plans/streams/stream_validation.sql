WITH dates AS (
    SELECT date,
           count(*) FILTER (feed = 'flash_feed') AS flash_rows,
           count(*) FILTER (feed = 'actuals_feed') AS actual_rows,
           count(*) FILTER (feed = 'actuals_feed' AND revenue < 0) AS negative_rows,
           flash_rows = actual_rows AND flash_rows = (SELECT count(*) FROM locations) AS is_complete,
           max(received_at) AS last_arrival
    FROM first_messages
    GROUP BY date
)
SELECT date, flash_rows, actual_rows, negative_rows,
       CASE WHEN NOT is_complete THEN 'count_mismatch' WHEN negative_rows > 0 THEN 'invalid_values' ELSE 'passed'
       END AS status,
       CASE WHEN is_complete THEN last_arrival END AS completed_at
FROM dates
