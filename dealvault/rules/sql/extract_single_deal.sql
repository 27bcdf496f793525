-- uses: source_rows, batch_tags
SELECT product_base_id, product_name, product_description, category, brand, product_rating, product_image,
    shop_name, shop_link, revenue, sale_month, price, quantity, deal_name,
    TIMESTAMP '2025-07-01' AS load_date, 'initial_load' AS record_source
FROM source_rows JOIN batch_tags ON content_id = md5_number(content) WHERE deal_name = 'Velquon'
