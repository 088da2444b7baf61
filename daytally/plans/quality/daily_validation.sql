WITH counts AS (
    SELECT date,
           (SELECT count(*) FROM locations) AS expected,
           count(*) FILTER (table_name = 'daily_flash') AS flash_rows,
           count(*) FILTER (table_name = 'daily_actuals') AS actual_rows,
           count(*) FILTER (table_name = 'daily_actuals' AND (revenue IS NULL OR revenue < 0)) AS invalid_rows
    FROM calendar LEFT JOIN stored USING (date)
    GROUP BY date
)
SELECT *,
       CASE WHEN flash_rows != expected OR actual_rows != expected THEN 'count_mismatch'
            WHEN invalid_rows > 0 THEN 'invalid_values'
            ELSE 'passed' END AS status,
       CASE status
           WHEN 'count_mismatch' THEN format(
               'Row count mismatch for {}: expected {} locations, got {} flash rows and {} actuals rows.',
               date, expected, flash_rows, actual_rows)
           WHEN 'invalid_values' THEN format(
               'Found {} invalid (null/negative) actual_revenue rows for {}.', invalid_rows, date)
           ELSE format(
               'Validation passed for {}: {} flash rows, {} actuals rows, all valid.',
               date, flash_rows, actual_rows)
       END AS message
FROM counts
