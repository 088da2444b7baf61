SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
       count(*) AS messages,
       count(*) FILTER (NOT is_valid) AS invalid,
       count(*) FILTER (is_valid AND make_timestamp(epoch_us(received_at))::DATE - date > 1) AS late
FROM (SELECT DISTINCT * FROM messages WHERE feed = 'actuals_feed')
GROUP BY hour_start
