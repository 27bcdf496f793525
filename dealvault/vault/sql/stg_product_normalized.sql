-- uses: hashed_staging
SELECT product_base_id, product_name, product_description, category, brand, product_rating, product_image,
    shop_name, shop_link, revenue, sale_month, price, quantity, product_hash_key, product_hash_diff,
    max(load_date) AS load_date, max(record_source) AS record_source
FROM hashed_staging GROUP BY ALL
