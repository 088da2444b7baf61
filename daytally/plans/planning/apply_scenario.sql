SELECT rate_id, scenario, date, location_id,
       round(projected_revenue::DECIMAL(28, 2) * (1 + coalesce(revenue_deviation, 0.0)), 2)::DECIMAL(18, 2)
           AS scenario_revenue,
       greatest(0, trunc(projected_attendance::BIGINT * (1 + coalesce(attendance_deviation, 0.0))))::BIGINT
           AS scenario_attendance
FROM scenario_rates JOIN daily_flash USING (location_id)
WHERE (first_date IS NULL OR date >= first_date) AND (last_date IS NULL OR date <= last_date)
