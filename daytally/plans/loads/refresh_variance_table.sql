SELECT date, location_id, projected_revenue, actual_revenue, pct AS revenue_variance_pct,
       date_trunc('month', completed_on)::DATE AS added_in
FROM merged_pairs
