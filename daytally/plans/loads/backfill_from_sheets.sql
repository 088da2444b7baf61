WITH first_lines AS (
    SELECT * FROM conformed_lines
    WHERE accepted AND location_id IN (SELECT id FROM locations)
    QUALIFY row_number() OVER (PARTITION BY date, location_id ORDER BY line_id) = 1
),
sheet_figures AS (
    SELECT 'daily_flash' AS table_name, date, location_id,
           projected_revenue AS revenue, projected_attendance AS attendance
    FROM first_lines
    UNION ALL
    SELECT 'daily_actuals', date, location_id, actual_revenue, actual_attendance FROM first_lines
)
SELECT * FROM sheet_figures ANTI JOIN stored USING (table_name, date, location_id)
