-- The terms that the statements beside the queries are written in.
WITH stored AS (
    SELECT 'daily_flash' AS table_name, id, date, location_id,
           projected_revenue AS revenue, projected_attendance AS attendance
    FROM daily_flash
    UNION ALL
    SELECT 'daily_actuals', id, date, location_id, actual_revenue, actual_attendance FROM daily_actuals
),
calendar AS (
    SELECT first_date + unnest(range(last_date - first_date + 1))::INTEGER AS date
    FROM (SELECT min(date) AS first_date, max(date) AS last_date FROM stored)
),
messages AS (
    SELECT *, coalesce(date IS NOT NULL AND attendance IS NOT NULL AND abs(revenue) < 100000000
                       AND location_id IN (SELECT id FROM locations), false) AS is_valid
    FROM (
        SELECT 'flash_feed' AS feed, 'daily_flash' AS table_name, feed_id, received_at, date, location_id,
               projected_revenue AS revenue, projected_attendance AS attendance
        FROM flash_feed
        UNION ALL
        SELECT 'actuals_feed', 'daily_actuals', feed_id, received_at, date, location_id,
               actual_revenue, actual_attendance
        FROM actuals_feed
    )
),
valid_messages AS (
    SELECT * REPLACE (revenue::DECIMAL(10, 2) AS revenue),
           make_timestamp(epoch_us(received_at))::DATE AS received_on,
           to_timestamp(epoch(date) + 30 * 3600) AS deadline
    FROM messages
    WHERE is_valid
),
first_messages AS (
    SELECT * FROM valid_messages
    QUALIFY row_number() OVER (PARTITION BY feed, date, location_id ORDER BY received_at, feed_id) = 1
),
last_messages AS (
    SELECT * FROM valid_messages
    QUALIFY row_number() OVER (PARTITION BY feed, date, location_id ORDER BY received_at DESC, feed_id DESC) = 1
),
-- The daily tables after a first-write-wins load of both feeds. Only added rows have a received_at.
merged AS (
    SELECT * FROM stored
    UNION ALL BY NAME
    SELECT * FROM first_messages ANTI JOIN stored USING (table_name, date, location_id)
),
figures AS (
    SELECT 'stored' AS origin, * FROM stored
    UNION ALL BY NAME
    SELECT 'feeds' AS origin, * FROM first_messages
    UNION ALL BY NAME
    SELECT 'merged' AS origin, * FROM merged
),
-- DuckDB divides decimals as doubles, so a quotient n / d is rounded in integers as (2|n| + |d|) // 2|d|.
all_pairs AS (
    SELECT p.origin, p.date, p.location_id, l.name AS location_name, l.city,
           p.revenue AS projected_revenue, a.revenue AS actual_revenue,
           p.attendance AS projected_attendance, a.attendance AS actual_attendance,
           greatest(p.received_at, a.received_at) AS completed_at,
           greatest(p.received_on, a.received_on) AS completed_on,
           p.deadline,
           (a.revenue - p.revenue)::DECIMAL(18, 2) AS revenue_variance,
           a.attendance::BIGINT - p.attendance AS attendance_variance,
           (sign(revenue_variance) * sign(p.revenue)
            * ((2000000 * abs(revenue_variance)::DECIMAL(28, 2) + 100 * abs(p.revenue))::BIGINT
               // nullif(200 * abs(p.revenue), 0)::BIGINT) * 0.01)::DECIMAL(18, 2) AS pct,
           (sign(attendance_variance) * sign(p.attendance)
            * ((20000 * abs(attendance_variance) + abs(p.attendance::BIGINT))
               // nullif(2 * abs(p.attendance::BIGINT), 0)) * 0.01)::DECIMAL(18, 2) AS attendance_pct,
           CASE WHEN pct >= 15 THEN 'over_projection' WHEN pct <= -15 THEN 'under_projection' END AS anomaly_type
    FROM figures p
    JOIN figures a ON (a.origin, a.date, a.location_id) = (p.origin, p.date, p.location_id)
    JOIN locations l ON l.id = p.location_id
    WHERE p.table_name = 'daily_flash' AND a.table_name = 'daily_actuals'
),
pairs AS (SELECT * FROM all_pairs WHERE origin = 'stored'),
flagged AS (SELECT * FROM pairs WHERE anomaly_type IS NOT NULL),
feed_pairs AS (SELECT * FROM all_pairs WHERE origin = 'feeds'),
merged_pairs AS (SELECT * FROM all_pairs WHERE origin = 'merged'),
newest_plan AS (
    SELECT * FROM daily_flash QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY date DESC) = 1
),
growth_factors AS (
    SELECT * FROM growth_rates
    QUALIFY row_number() OVER (PARTITION BY run_date, location_id ORDER BY rate_id) = 1
),
register_entries AS (
    SELECT * FROM location_feed
    WHERE location_id IS NOT NULL AND length(name) <= 100 AND length(city) <= 100
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY received_at, feed_id) = 1
),
split_lines AS (
    SELECT line_id, location_id, [trim(cell, ' ') FOR cell IN string_split(line_text, ',')] AS cells
    FROM sheet_lines
),
typed_lines AS (
    SELECT line_id, location_id,
           CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND f[1] >= '0001'
                THEN try_cast(f[1] AS DATE) END AS date,
           CASE WHEN regexp_full_match(f[2], '[+-]?\d+(\.\d+)?')
                THEN try_cast(try_cast(f[2] AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END AS projected_revenue,
           CASE WHEN regexp_full_match(f[3], '[+-]?\d+') THEN try_cast(f[3] AS INTEGER) END AS projected_attendance,
           CASE WHEN regexp_full_match(f[4], '[+-]?\d+(\.\d+)?')
                THEN try_cast(try_cast(f[4] AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END AS actual_revenue,
           CASE WHEN regexp_full_match(f[5], '[+-]?\d+') THEN try_cast(f[5] AS INTEGER) END AS actual_attendance
    FROM (SELECT *, CASE WHEN len(cells) = 5 THEN cells END AS f FROM split_lines)
),
conformed_lines AS (
    SELECT *,
           location_id IS NOT NULL AND date IS NOT NULL
               AND projected_revenue IS NOT NULL AND projected_attendance IS NOT NULL
               AND actual_revenue IS NOT NULL AND actual_attendance IS NOT NULL AS accepted
    FROM typed_lines
)
