SELECT location_name,
       sum(actual_revenue)::DECIMAL(28, 2) AS actual_total,
       sum(projected_revenue)::DECIMAL(28, 2) AS projected_total,
       avg(pct) AS avg_variance_pct,
       count(anomaly_type) AS anomaly_days
FROM feed_pairs
GROUP BY location_name
