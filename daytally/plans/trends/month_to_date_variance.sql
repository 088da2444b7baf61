SELECT date, location_id,
       (sum(projected_revenue) OVER so_far)::DECIMAL(28, 2) AS projected_total,
       (sum(actual_revenue) OVER so_far)::DECIMAL(28, 2) AS actual_total,
       (actual_total - projected_total)::DECIMAL(28, 2) AS variance,
       (sign(actual_total - projected_total) * sign(projected_total)
        * ((2000000 * abs(actual_total - projected_total) + 100 * abs(projected_total))::HUGEINT
           // nullif(200 * abs(projected_total), 0)::HUGEINT)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS variance_pct
FROM pairs
WINDOW so_far AS (PARTITION BY location_id, date_trunc('month', date) ORDER BY date)
