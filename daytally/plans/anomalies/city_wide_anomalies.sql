SELECT date, city, anomaly_type, reporting, count(*) AS flagged,
       sum(revenue_variance)::DECIMAL(28, 2) AS revenue_variance
FROM (SELECT *, count(pct) OVER (PARTITION BY date, city) AS reporting FROM pairs)
WHERE anomaly_type IS NOT NULL
GROUP BY date, city, anomaly_type, reporting
HAVING count(*) >= 2 AND 2 * count(*) > reporting
