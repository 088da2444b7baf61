SELECT feed AS table_name, m.date, m.location_id,
       count(*) AS feed_rows,
       count(DISTINCT feed_id) AS messages,
       count(DISTINCT concat(m.revenue, '/', m.attendance)) AS versions,
       count(s.id) > 0 AS is_stored
FROM messages m
LEFT JOIN stored s ON s.table_name = m.table_name AND s.date = m.date AND s.location_id = m.location_id
WHERE m.date IS NOT NULL AND m.location_id IS NOT NULL
GROUP BY feed, m.date, m.location_id
HAVING feed_rows > 1 OR is_stored
