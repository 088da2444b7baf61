WITH candidates AS (
    SELECT *, unnest([-2, -1, 1, 2]) AS places_slipped,
           round(actual_revenue * unnest([100, 10, 0.1, 0.01]::DECIMAL(5, 2)[]), 2)::DECIMAL(18, 2) AS likely_revenue
    FROM flagged
    WHERE abs(attendance_pct) < 50
),
judged AS (
    SELECT *,
           (sign(likely_revenue - projected_revenue) * sign(projected_revenue)
            * ((2000000 * abs(likely_revenue - projected_revenue)::DECIMAL(28, 2) + 100 * abs(projected_revenue))
                   ::BIGINT // nullif(200 * abs(projected_revenue), 0)::BIGINT) * 0.01)::DECIMAL(18, 2) AS likely_pct
    FROM candidates
)
SELECT date, location_id, projected_revenue, actual_revenue, places_slipped, likely_revenue, likely_pct
FROM judged
WHERE abs(likely_pct) < 50
