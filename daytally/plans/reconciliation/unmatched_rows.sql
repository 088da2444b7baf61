SELECT date, location_id,
       CASE WHEN location_id NOT IN (SELECT id FROM locations) THEN 'unknown_location'
            WHEN a.id IS NULL THEN 'no_actual'
            ELSE 'no_projection' END AS reason,
       projected_revenue, actual_revenue
FROM daily_flash p FULL JOIN daily_actuals a USING (date, location_id)
WHERE p.id IS NULL OR a.id IS NULL OR location_id NOT IN (SELECT id FROM locations)
