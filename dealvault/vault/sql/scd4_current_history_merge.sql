-- uses: newest_staged
SELECT product_hash_key, product_base_id, product_hash_diff,
    product_name, product_description, category, brand, product_rating, product_image, shop_name, shop_link, price,
    load_date, first_load_date, history_rows
FROM newest_staged JOIN (
    SELECT product_base_id, min(load_date) AS first_load_date,
        count(DISTINCT (load_date, product_hash_diff)) AS history_rows
    FROM hashed_staging GROUP BY ALL
) USING (product_base_id)
