SELECT date,
       (row_number() OVER (PARTITION BY date ORDER BY abs(revenue_variance) DESC, location_id))::INTEGER
           AS position,
       location_id, location_name, revenue_variance, pct AS revenue_variance_pct
FROM flagged
QUALIFY position <= 10
