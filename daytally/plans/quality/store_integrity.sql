WITH checked AS (
    SELECT 'locations' AS table_name, id, NULL::BIGINT AS location_id, NULL::DATE AS date,
           id IS NULL OR name IS NULL OR city IS NULL AS has_null,
           length(name) > 100 OR length(city) > 100 AS too_large
    FROM locations
    UNION ALL
    SELECT 'members', id, location_id, NULL,
           id IS NULL OR location_id IS NULL OR join_date IS NULL OR status IS NULL, length(status) > 20
    FROM members
    UNION ALL
    SELECT table_name, id, location_id, date,
           id IS NULL OR location_id IS NULL OR date IS NULL OR revenue IS NULL OR attendance IS NULL, false
    FROM stored
),
offences AS (
    SELECT table_name, 'not_null' AS rule FROM checked WHERE has_null
    UNION ALL
    SELECT table_name, 'bounds' FROM checked WHERE too_large
    UNION ALL
    SELECT table_name, 'unique_id' FROM checked QUALIFY count(*) OVER (PARTITION BY table_name, id) > 1
    UNION ALL
    SELECT table_name, 'reference' FROM checked
    WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations)
    UNION ALL
    SELECT table_name, 'unique_day' FROM checked
    QUALIFY count(*) OVER (PARTITION BY table_name, location_id, date) > 1
),
rules AS (
    SELECT table_name, unnest(['not_null', 'bounds', 'unique_id', 'reference', 'unique_day'][:kinds]) AS rule
    FROM (VALUES ('locations', 3), ('members', 4), ('daily_flash', 5), ('daily_actuals', 5)) t(table_name, kinds)
)
SELECT table_name, rule, count(offences.rule) AS offending_rows
FROM rules LEFT JOIN offences USING (table_name, rule)
GROUP BY table_name, rule
