SELECT date, location_id, location_name, pct AS revenue_variance_pct, anomaly_type
FROM merged_pairs
WHERE date = DATE '2026-07-20'
  AND anomaly_type IS NOT NULL
  AND (SELECT count(*) FILTER (table_name = 'daily_flash') = (SELECT count(*) FROM locations)
              AND count(*) FILTER (table_name = 'daily_actuals') = (SELECT count(*) FROM locations)
              AND count(*) FILTER (table_name = 'daily_actuals' AND revenue < 0) = 0
       FROM merged
       WHERE date = DATE '2026-07-20')
