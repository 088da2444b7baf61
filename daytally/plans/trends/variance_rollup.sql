SELECT month_start,
       CASE grouping(city, location_id) WHEN 0 THEN 'location' WHEN 1 THEN 'city' ELSE 'chain' END AS level,
       city, location_id, count(*) AS pairs, count(anomaly_type) AS anomalies,
       sum(projected_revenue)::DECIMAL(28, 2) AS projected_total,
       sum(actual_revenue)::DECIMAL(28, 2) AS actual_total,
       (sign(actual_total - projected_total) * sign(projected_total)
        * ((2000000 * abs(actual_total - projected_total) + 100 * abs(projected_total))::HUGEINT
           // nullif(200 * abs(projected_total), 0)::HUGEINT)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS variance_pct
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM pairs)
GROUP BY month_start, ROLLUP (city, location_id)
