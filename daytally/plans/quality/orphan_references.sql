WITH mentions AS (
    SELECT table_name, location_id FROM stored
    UNION ALL SELECT feed, location_id FROM messages
    UNION ALL SELECT 'members', location_id FROM members
    UNION ALL SELECT 'member_feed', location_id FROM member_feed
    UNION ALL SELECT 'sheet_lines', location_id FROM sheet_lines
    UNION ALL SELECT 'plan_baselines', location_id FROM plan_baselines
    UNION ALL SELECT 'growth_rates', location_id FROM growth_rates
    UNION ALL SELECT 'scenario_rates', location_id FROM scenario_rates
)
SELECT table_name, location_id, count(*) AS row_count,
       EXISTS (SELECT 1 FROM location_feed r WHERE r.location_id = m.location_id) AS in_register
FROM mentions m
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations)
GROUP BY table_name, location_id
