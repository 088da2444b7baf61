SELECT p.date, p.location_id, p.deadline, a.received_at AS resolved_at
FROM first_messages p
LEFT JOIN first_messages a ON a.feed = 'actuals_feed' AND a.date = p.date AND a.location_id = p.location_id
WHERE p.feed = 'flash_feed'
  AND p.deadline < (SELECT max(received_at) FROM messages)
  AND (a.received_at IS NULL OR a.received_at > p.deadline)
