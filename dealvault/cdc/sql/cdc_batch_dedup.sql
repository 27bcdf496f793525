-- uses: log_rows, record_tags
SELECT time_bucket(INTERVAL 5 MINUTE, change_timestamp) AS batch_start, product_base_id, deal_name, operation_type,
    product_name, price, revenue, sale_month, min(change_timestamp) AS change_timestamp,
    first(quantity ORDER BY change_timestamp, content) AS quantity, count(*) AS copies
FROM log_rows JOIN record_tags ON content_id = md5_number(content) WHERE operation_type IN ('c', 'u', 'r') GROUP BY ALL
