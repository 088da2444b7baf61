WITH sums AS (
    SELECT coalesce(sum(actual_revenue), 0)::DECIMAL(28, 2) AS actual_total,
           coalesce(sum(projected_revenue), 0)::DECIMAL(28, 2) AS projected_total,
           avg(pct) AS avg_variance_pct,
           count(anomaly_type) AS anomaly_days,
           abs(sum(pct) * 100)::HUGEINT AS hundredths,
           (hundredths + 5 * count(pct)) // (10 * count(pct))
               - (hundredths % (20 * count(pct)) = 5 * count(pct))::INTEGER AS tenths
    FROM pairs
)
SELECT actual_total, projected_total, avg_variance_pct, anomaly_days,
       '$' || CASE WHEN actual_total < 0 THEN '-' ELSE '' END
           || format('{:,}', (round(abs(actual_total)) - (abs(actual_total) % 2 = 0.5)::INTEGER)::BIGINT)
           AS actual_label,
       '$' || CASE WHEN projected_total < 0 THEN '-' ELSE '' END
           || format('{:,}', (round(abs(projected_total)) - (abs(projected_total) % 2 = 0.5)::INTEGER)::BIGINT)
           AS projected_label,
       CASE WHEN avg_variance_pct < 0 THEN '-' ELSE '' END || (tenths // 10) || '.' || (tenths % 10) || '%'
           AS variance_label
FROM sums
