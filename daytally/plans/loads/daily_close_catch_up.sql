WITH dates AS (
    SELECT date,
           count(received_at) AS inserted_rows,
           count(*) FILTER (table_name = 'daily_flash') AS flash_rows,
           count(*) FILTER (table_name = 'daily_actuals') AS actual_rows,
           CASE WHEN flash_rows != actual_rows OR flash_rows != (SELECT count(*) FROM locations)
                    THEN 'count_mismatch'
                WHEN bool_or(table_name = 'daily_actuals' AND revenue < 0) THEN 'invalid_values'
                ELSE 'passed' END AS status
    FROM merged
    WHERE date IN (SELECT date FROM valid_messages)
    GROUP BY date
)
SELECT *,
       CASE WHEN status = 'passed' THEN (SELECT count(anomaly_type) FROM merged_pairs p WHERE p.date = dates.date)
       END AS anomalies
FROM dates
