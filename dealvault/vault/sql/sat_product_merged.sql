-- uses: hashed_staging
SELECT product_hash_key, product_hash_diff,
    product_name, product_description, category, brand, product_rating, product_image, shop_name, shop_link, price,
    load_date, max(record_source) OVER (PARTITION BY content) AS record_source
FROM hashed_staging QUALIFY row_number() OVER (PARTITION BY product_base_id, product_hash_diff ORDER BY place DESC) = 1
