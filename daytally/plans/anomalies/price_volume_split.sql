SELECT date, location_id, revenue_variance,
       (sign(cents) * sign(visits) * ((2 * abs(cents) + abs(visits)) // nullif(2 * abs(visits), 0))::DECIMAL(30, 0)
        * 0.01)::DECIMAL(28, 2) AS volume_effect,
       (revenue_variance - volume_effect)::DECIMAL(28, 2) AS price_effect,
       CASE abs(volume_effect) >= abs(price_effect) WHEN true THEN 'attendance' WHEN false THEN 'spend' END
           AS main_cause
FROM (
    SELECT *, (projected_revenue * 100)::HUGEINT * attendance_variance AS cents,
           projected_attendance::HUGEINT AS visits
    FROM flagged
)
