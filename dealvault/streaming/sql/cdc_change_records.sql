-- uses: tagged_upserts
SELECT partition_id, msg_offset, deal_name,
    product_base_id, product_name, product_description, category, brand, product_rating, product_image,
    shop_name, shop_link, revenue, sale_month, price, quantity,
    op AS operation_type, change_time AS change_timestamp, msg_timestamp AS load_date, 'cdc_kafka' AS record_source,
    ('0x' || left(md5(product_base_id::VARCHAR), 15))::BIGINT AS product_hash_key,
    ('0x' || left(md5(deal_name), 15))::BIGINT AS deal_hash_key,
    ('0x' || left(md5(concat(product_base_id, '||', deal_name)), 15))::BIGINT AS product_deal_hash_key,
    ('0x' || left(md5(concat(product_name, '||', price, '||', revenue)), 15))::BIGINT AS product_hash_diff
FROM tagged_upserts
