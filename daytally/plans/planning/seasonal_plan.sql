WITH weekdays AS (
    SELECT location_id, isodow(date) AS weekday, count(*) AS days,
           (100 * sum(actual_revenue))::HUGEINT AS cents, sum(actual_attendance) AS visits
    FROM daily_actuals
    WHERE date < DATE '2026-07-20' AND actual_revenue >= 0 AND actual_attendance >= 0
    GROUP BY ALL
),
-- Each index in ten-thousandths.
indexes AS (
    SELECT location_id, weekday,
           (20000 * cents * sum(days) OVER week + days * sum(cents) OVER week)
               // nullif(2 * days * sum(cents) OVER week, 0) AS revenue_index,
           (20000 * visits * sum(days) OVER week + days * sum(visits) OVER week)
               // nullif(2 * days * sum(visits) OVER week, 0) AS attendance_index
    FROM weekdays
    WINDOW week AS (PARTITION BY location_id)
),
wanted AS (
    SELECT id AS location_id, DATE '2026-07-20' AS first_date, DATE '2026-07-20' + unnest(range(28))::INTEGER AS date
    FROM locations
)
SELECT w.date, w.location_id,
       round(coalesce(p.projected_revenue, 2500.00) * coalesce(revenue_index, 10000)::DECIMAL(20, 0) * 0.0001, 2)
           ::DECIMAL(18, 2) AS projected_revenue,
       (coalesce(p.projected_attendance, 150) * coalesce(attendance_index, 10000) // 10000)::BIGINT
           AS projected_attendance
FROM wanted w
ASOF LEFT JOIN daily_flash p ON p.location_id = w.location_id AND w.first_date > p.date
LEFT JOIN indexes i ON i.location_id = w.location_id AND i.weekday = isodow(w.date)
