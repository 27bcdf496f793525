-- uses: upserts
SELECT partition_id, msg_offset, product_base_id,
    if((product_name, price, revenue, sale_month) = lag((product_name, price, revenue, sale_month)) OVER product,
        'unwatched_field', 'reverted') AS cause,
    price, lag(price) OVER product AS previous_price, first_seen
FROM upserts WINDOW product AS (PARTITION BY product_base_id ORDER BY arrival)
QUALIFY NOT is_first AND content != lag(content) OVER product
