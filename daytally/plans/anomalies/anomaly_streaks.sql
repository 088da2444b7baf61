WITH marked AS (
    SELECT *, (lag((date + 1, anomaly_type)) OVER (PARTITION BY location_id ORDER BY date)
               IS DISTINCT FROM (date, anomaly_type))::INTEGER AS starts_run
    FROM flagged
),
runs AS (SELECT *, sum(starts_run) OVER (PARTITION BY location_id ORDER BY date) AS run FROM marked)
SELECT location_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days, anomaly_type,
       sum(revenue_variance)::DECIMAL(28, 2) AS revenue_variance
FROM runs
GROUP BY location_id, run, anomaly_type
HAVING count(*) >= 2
