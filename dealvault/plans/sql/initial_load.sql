-- uses: source_rows, batch_tags
SELECT ('0x' || left(md5(concat(product_base_id, '||', deal_name)), 15))::BIGINT AS product_deal_hash_key,
    product_base_id, deal_name, TIMESTAMP '2025-07-01' AS load_date, 'initial_load' AS record_source,
    count(*) AS staged_rows, count(DISTINCT (product_name, price, revenue)) AS versions,
    product_base_id NOT IN (SELECT product_base_id FROM stg_products) AS new_product
FROM source_rows JOIN batch_tags ON content_id = md5_number(content)
WHERE deal_name NOT IN (SELECT deal_name FROM stg_products) GROUP BY product_base_id, deal_name
