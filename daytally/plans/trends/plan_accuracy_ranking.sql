WITH sums AS (
    SELECT location_id, count(*) AS days, sum(abs(projected_revenue)) AS weight,
           sum(abs(revenue_variance)) AS missed, sum(revenue_variance) AS bias
    FROM pairs
    GROUP BY location_id
),
scores AS (
    SELECT location_id, days,
           (sign(missed) * sign(weight)
            * ((2000000 * abs(missed) + 100 * abs(weight))::HUGEINT
               // nullif(200 * abs(weight), 0)::HUGEINT)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS error_pct,
           (sign(bias) * sign(weight)
            * ((2000000 * abs(bias) + 100 * abs(weight))::HUGEINT
               // nullif(200 * abs(weight), 0)::HUGEINT)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS bias_pct
    FROM sums
)
SELECT *, CASE WHEN error_pct IS NOT NULL THEN rank() OVER (ORDER BY error_pct NULLS LAST) END AS accuracy_rank
FROM scores
