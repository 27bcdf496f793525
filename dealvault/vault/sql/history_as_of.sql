-- uses: hashed_staging
SELECT product_base_id, product_hash_diff,
    product_name, product_description, category, brand, product_rating, product_image, shop_name, shop_link, price,
    load_date AS valid_from, coalesce(next_load, TIMESTAMP '9999-12-31 23:59:59') AS valid_to
FROM hashed_staging LEFT JOIN (
    SELECT product_base_id, min(load_date) AS next_load FROM stg_products WHERE load_date > '2025-03-15' GROUP BY ALL
) USING (product_base_id)
WHERE load_date <= '2025-03-15' QUALIFY row_number() OVER (PARTITION BY product_base_id ORDER BY place DESC) = 1
