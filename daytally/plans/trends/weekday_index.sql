SELECT location_id, isodow(date)::INTEGER AS weekday, count(*) AS days,
       avg(actual_revenue) / nullif(any_value(mean_revenue), 0) AS revenue_index,
       avg(actual_attendance) / nullif(any_value(mean_attendance), 0) AS attendance_index
FROM daily_actuals
JOIN (
    SELECT location_id, avg(actual_revenue) AS mean_revenue, avg(actual_attendance) AS mean_attendance
    FROM daily_actuals
    GROUP BY location_id
) USING (location_id)
GROUP BY location_id, isodow(date)
