SELECT date, 0::BIGINT AS line_no,
       CASE WHEN count(pct) = 0 THEN 'No anomalies flagged for ' || date || '.'
            ELSE count(pct) || ' anomaly(ies) flagged for ' || date || ':' END AS message
FROM calendar LEFT JOIN flagged USING (date)
GROUP BY date
UNION ALL
SELECT date, row_number() OVER (PARTITION BY date ORDER BY location_id),
       '  - ' || location_name || ': ' || pct || '% (' || anomaly_type || ')'
FROM flagged
