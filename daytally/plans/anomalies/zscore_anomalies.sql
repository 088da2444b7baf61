SELECT date, location_id, pct AS revenue_variance_pct,
       count(*) OVER earlier AS history_days,
       (pct - avg(pct) OVER earlier) / nullif(stddev_samp(pct) OVER earlier, 0) AS z_score
FROM pairs
WHERE pct IS NOT NULL
WINDOW earlier AS (PARTITION BY location_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY history_days >= 14 AND min(pct) OVER earlier < max(pct) OVER earlier AND abs(z_score) >= 3
