-- Staging with its hashes, a key for the business columns, and each row's place in staging order.
SELECT *, create_sort_key(
        product_base_id, 'ASC NULLS FIRST', product_name, 'ASC NULLS FIRST', product_description, 'ASC NULLS FIRST',
        category, 'ASC NULLS FIRST', brand, 'ASC NULLS FIRST', product_rating, 'ASC NULLS FIRST',
        product_image, 'ASC NULLS FIRST', shop_name, 'ASC NULLS FIRST', shop_link, 'ASC NULLS FIRST',
        revenue, 'ASC NULLS FIRST', sale_month, 'ASC NULLS FIRST', price, 'ASC NULLS FIRST', quantity, 'ASC NULLS FIRST'
    ) AS content,
    ('0x' || left(md5(product_base_id::VARCHAR), 15))::BIGINT AS product_hash_key,
    ('0x' || left(md5(deal_name), 15))::BIGINT AS deal_hash_key,
    ('0x' || left(md5(concat(product_base_id, '||', deal_name)), 15))::BIGINT AS product_deal_hash_key,
    ('0x' || left(md5(concat(product_name, '||', price, '||', revenue)), 15))::BIGINT AS product_hash_diff,
    ('0x' || left(md5(concat(revenue, '||', sale_month, '||', quantity)), 15))::BIGINT AS revenue_hash_diff,
    dense_rank() OVER (ORDER BY load_date, product_hash_diff, content) AS place
FROM stg_products
