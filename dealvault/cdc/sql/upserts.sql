-- uses: messages
SELECT *, arrival = min(arrival) OVER fingerprint AS is_first, min(msg_timestamp) OVER fingerprint AS first_seen
FROM messages WHERE status = 'upsert'
WINDOW fingerprint AS (PARTITION BY product_base_id, product_name, price, revenue, sale_month)
