SELECT grouping(location_name) = 1 AS is_all,
       coalesce(location_name, 'All locations') AS selection,
       coalesce(sum(actual_revenue), 0)::DECIMAL(28, 2) AS actual_total,
       coalesce(sum(projected_revenue), 0)::DECIMAL(28, 2) AS projected_total,
       avg(pct) AS avg_variance_pct,
       count(anomaly_type) AS anomaly_days
FROM pairs
GROUP BY ROLLUP (location_name)
