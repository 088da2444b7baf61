WITH weeks AS (
    SELECT location_id, date_trunc('week', date)::DATE AS week_start, count(*) AS days,
           sum(projected_revenue)::DECIMAL(28, 2) AS projected_total,
           sum(actual_revenue)::DECIMAL(28, 2) AS actual_total,
           sum(projected_attendance)::BIGINT AS projected_visits,
           sum(actual_attendance)::BIGINT AS actual_visits
    FROM pairs
    GROUP BY location_id, week_start
)
SELECT w.*, (w.actual_total - b.actual_total)::DECIMAL(28, 2) AS actual_change
FROM weeks w LEFT JOIN weeks b ON b.location_id = w.location_id AND b.week_start = w.week_start - 7
