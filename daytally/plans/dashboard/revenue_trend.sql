SELECT date, 'projected_revenue' AS metric, projected_revenue AS revenue FROM pairs
UNION ALL
SELECT date, 'actual_revenue', actual_revenue FROM pairs
