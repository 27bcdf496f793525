-- uses: tagged_upserts
SELECT date_trunc('hour', change_time) AS window_start, deal_name, count(*) AS changes,
    count(*) FILTER (op = 'c') AS creates,
    count(*) FILTER (msg_timestamp > change_time + INTERVAL 5 MINUTE) AS late_changes,
    min(price) AS min_price, max(price) AS max_price
FROM tagged_upserts WHERE msg_timestamp <= change_time + INTERVAL 24 HOUR GROUP BY ALL
