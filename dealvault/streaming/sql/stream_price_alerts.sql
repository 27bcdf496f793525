-- uses: messages
WITH heeded AS (
    FROM messages WHERE status IN ('upsert', 'delete')
    QUALIFY change_time = max(change_time) OVER (PARTITION BY product_base_id ORDER BY arrival)
)
SELECT partition_id, msg_offset, product_base_id, change_time,
    lag(if(status = 'upsert', price, NULL)) OVER (PARTITION BY product_base_id ORDER BY arrival) AS old_price,
    price AS new_price, (price::DECIMAL(38, 2) - old_price) / old_price AS change_ratio
FROM heeded
QUALIFY status = 'upsert' AND old_price > 0
    AND abs(price::DECIMAL(38, 2) - old_price) * 10 >= old_price::DECIMAL(38, 2) * 3
