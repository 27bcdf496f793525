-- uses: source_rows, messages
WITH candidates AS (
    SELECT *, updated_at AS changed_at, 'initial_load' AS record_source, 0 AS arrival, 'upsert' AS status
    FROM source_rows WHERE updated_at < '2025-05-01'
    UNION ALL BY NAME SELECT *, change_time AS changed_at, 'cdc_kafka' AS record_source
    FROM messages WHERE status IN ('upsert', 'delete')
)
SELECT product_base_id, product_name, product_description, category, brand, product_rating, product_image,
    shop_name, shop_link, revenue, sale_month, price, quantity, changed_at, record_source
FROM candidates
QUALIFY row_number() OVER (PARTITION BY product_base_id ORDER BY changed_at DESC, arrival DESC, content DESC) = 1
    AND status = 'upsert'
