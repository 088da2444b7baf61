SELECT location_name, avg(pct) AS avg_variance_pct FROM pairs GROUP BY location_name
