SELECT d.date, d.location_id, count(*) AS days,
       sum(p.projected_revenue)::DECIMAL(28, 2) AS projected_total,
       sum(p.actual_revenue)::DECIMAL(28, 2) AS actual_total,
       (sign(actual_total - projected_total) * sign(projected_total)
        * ((2000000 * abs(actual_total - projected_total) + 100 * abs(projected_total))::HUGEINT
           // nullif(200 * abs(projected_total), 0)::HUGEINT)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS variance_pct,
       coalesce(count(*) = 7 AND abs(variance_pct) >= 15, false) AS is_flagged
FROM pairs d JOIN pairs p ON p.location_id = d.location_id AND p.date BETWEEN d.date - 6 AND d.date
GROUP BY d.date, d.location_id
