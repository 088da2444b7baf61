SELECT location_id, month_start, count(*) AS joined,
       count(*) FILTER (plain = 'active') AS active,
       count(*) FILTER (plain = 'cancelled') AS cancelled,
       count(*) FILTER (plain = 'frozen') AS frozen,
       joined - active - cancelled - frozen AS other,
       (sum(count(*)) OVER (PARTITION BY location_id ORDER BY month_start))::BIGINT AS joined_to_date
FROM (
    SELECT location_id, date_trunc('month', join_date)::DATE AS month_start,
           translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM members
)
GROUP BY location_id, month_start
