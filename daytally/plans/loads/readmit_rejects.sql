WITH readmitted AS (
    SELECT table_name, date, location_id, revenue::DECIMAL(10, 2) AS revenue, attendance
    FROM messages
    WHERE NOT is_valid AND date IS NOT NULL AND attendance IS NOT NULL AND abs(messages.revenue) < 100000000
      AND location_id IN (SELECT location_id FROM register_entries)
    QUALIFY row_number() OVER (PARTITION BY feed, date, location_id ORDER BY received_at, feed_id) = 1
)
SELECT * FROM readmitted ANTI JOIN stored USING (table_name, date, location_id)
