WITH marked AS (
    SELECT *, (lag((date + 1, actual_revenue, actual_attendance)) OVER (PARTITION BY location_id ORDER BY date)
               IS DISTINCT FROM (date, actual_revenue, actual_attendance))::INTEGER AS starts_run
    FROM daily_actuals
),
runs AS (SELECT *, sum(starts_run) OVER (PARTITION BY location_id ORDER BY date) AS run FROM marked)
SELECT location_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       actual_revenue, actual_attendance
FROM runs
WHERE NOT (actual_revenue = 0 AND actual_attendance = 0)
GROUP BY location_id, run, actual_revenue, actual_attendance
HAVING count(*) >= 3
