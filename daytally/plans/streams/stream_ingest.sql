SELECT table_name, date, location_id, revenue, attendance FROM merged
