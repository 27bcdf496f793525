-- uses: upserts
SELECT product_base_id, product_name, price, revenue, sale_month, partition_id, msg_offset, msg_timestamp, op, quantity
FROM upserts WHERE is_first
