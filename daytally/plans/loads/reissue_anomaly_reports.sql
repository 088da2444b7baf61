-- The actuals, and from them the whole report, are worked out afresh as they stand after each load.
WITH reported AS (
    SELECT 0 AS since, date, location_id, actual_revenue AS revenue FROM daily_actuals
    UNION ALL BY NAME
    SELECT if(received_on < DATE '2026-07-23', 1, 2) AS since, date, location_id, revenue, received_at, feed_id
    FROM valid_messages WHERE feed = 'actuals_feed'
),
actuals AS (
    SELECT *
    FROM (SELECT unnest(range(since, 3))::INTEGER AS load_no, * FROM reported)
    QUALIFY row_number() OVER (
        PARTITION BY load_no, date, location_id ORDER BY since DESC, received_at DESC, feed_id DESC
    ) = 1
),
passed AS (
    SELECT load_no, date FROM actuals
    WHERE date IN (SELECT date FROM daily_flash GROUP BY date HAVING count(*) = (SELECT count(*) FROM locations))
    GROUP BY ALL
    HAVING count(*) = (SELECT count(*) FROM locations) AND min(revenue) >= 0
),
listed AS (
    SELECT load_no, date, location_id,
           (sign(revenue - projected_revenue) * sign(projected_revenue)
            * ((2000000 * abs(revenue - projected_revenue)::DECIMAL(28, 2) + 100 * abs(projected_revenue))::BIGINT
               // nullif(200 * abs(projected_revenue), 0)::BIGINT) * 0.01)::DECIMAL(18, 2) AS pct
    FROM actuals JOIN passed USING (load_no, date) JOIN daily_flash USING (date, location_id)
    WHERE location_id IN (SELECT id FROM locations) AND abs(pct) >= 15
)
SELECT load_no, date, location_id,
       CASE WHEN old_pct IS NULL THEN 'raised' WHEN new_pct IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
       old_pct, new_pct
FROM (SELECT load_no + 1 AS load_no, date, location_id, pct AS old_pct FROM listed)
FULL JOIN (SELECT load_no, date, location_id, pct AS new_pct FROM listed) USING (load_no, date, location_id)
WHERE load_no IN (1, 2) AND old_pct IS DISTINCT FROM new_pct
