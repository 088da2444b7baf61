SELECT threshold::INTEGER AS threshold,
       count(*) FILTER (pct >= t.threshold) AS over_count,
       count(*) FILTER (pct <= -t.threshold) AS under_count,
       count(DISTINCT location_id) AS location_count,
       coalesce(sum(abs(revenue_variance)), 0)::DECIMAL(28, 2) AS missed_revenue
FROM range(5, 55, 5) t(threshold) LEFT JOIN pairs ON abs(pct) >= t.threshold
GROUP BY t.threshold
