SELECT date, location_id,
       coalesce(m.revenue, a.actual_revenue) AS actual_revenue,
       coalesce(m.attendance, a.actual_attendance) AS actual_attendance,
       CASE WHEN a.id IS NULL THEN 'inserted'
            WHEN m.revenue != a.actual_revenue OR m.attendance != a.actual_attendance THEN 'updated'
            ELSE 'unchanged' END AS action,
       a.actual_revenue AS previous_revenue
FROM daily_actuals a
FULL JOIN (SELECT * FROM last_messages WHERE feed = 'actuals_feed') m USING (date, location_id)
