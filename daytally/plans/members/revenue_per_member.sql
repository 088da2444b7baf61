WITH months AS (
    SELECT location_id, date_trunc('month', date)::DATE AS month_start,
           sum(actual_revenue)::DECIMAL(28, 2) AS actual_total, sum(actual_attendance)::BIGINT AS actual_visits
    FROM daily_actuals
    GROUP BY location_id, month_start
),
counted AS (
    SELECT *, (SELECT count(*) FROM members m
               WHERE m.location_id = months.location_id AND join_date <= last_day(month_start)
                 AND translate(trim(status, ' '), 'ACTIVE', 'active') = 'active') AS active_members
    FROM months
)
SELECT *, actual_total / nullif(active_members, 0) AS revenue_per_member,
       actual_visits / nullif(active_members, 0) AS visits_per_member
FROM counted
