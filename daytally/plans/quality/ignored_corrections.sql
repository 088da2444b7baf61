SELECT k.date, k.location_id,
       k.revenue AS kept_revenue, k.attendance AS kept_attendance,
       l.revenue AS latest_revenue, l.attendance AS latest_attendance,
       (l.revenue - k.revenue)::DECIMAL(18, 2) AS revenue_difference,
       (SELECT count(DISTINCT feed_id) FROM valid_messages v
        WHERE v.feed = l.feed AND v.date = l.date AND v.location_id = l.location_id) AS messages
FROM merged k JOIN last_messages l USING (table_name, date, location_id)
WHERE l.feed = 'actuals_feed' AND (l.revenue != k.revenue OR l.attendance != k.attendance)
