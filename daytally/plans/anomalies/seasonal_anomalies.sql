WITH means AS (
    SELECT *,
           (100 * sum(actual_revenue) OVER same_weekday)::HUGEINT * count(*) OVER all_days AS n,
           (100 * sum(actual_revenue) OVER all_days)::HUGEINT * count(*) OVER same_weekday AS d
    FROM pairs
    WINDOW same_weekday AS (PARTITION BY location_id, isodow(date)), all_days AS (PARTITION BY location_id)
),
adjusted AS (
    SELECT *,
           (CASE WHEN d > 0 THEN sign(n) * ((20000 * abs(n) + d) // (2 * d)) ELSE 10000 END)::DECIMAL(22, 0)
               * 0.0001 AS weekday_index,
           round(projected_revenue * weekday_index, 2)::DECIMAL(28, 2) AS adjusted_revenue,
           (sign(actual_revenue - adjusted_revenue) * sign(adjusted_revenue)
            * ((2000000 * abs(actual_revenue - adjusted_revenue) + 100 * abs(adjusted_revenue))::HUGEINT
               // nullif(200 * abs(adjusted_revenue), 0)::HUGEINT)::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)
               AS adjusted_pct
    FROM means
)
SELECT date, location_id, pct AS revenue_variance_pct, adjusted_revenue, adjusted_pct,
       CASE WHEN abs(pct) >= 15 AND abs(adjusted_pct) >= 15 THEN 'remains'
            WHEN abs(pct) >= 15 THEN 'explained'
            ELSE 'new' END AS verdict
FROM adjusted
WHERE abs(pct) >= 15 OR abs(adjusted_pct) >= 15
