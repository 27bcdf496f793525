-- uses: hashed_staging
WITH hashed(hash_name, parts, hash_value) AS (
    SELECT 'product_hash_key', json_array(product_base_id), product_hash_key FROM hashed_staging
    UNION SELECT 'deal_hash_key', json_array(deal_name), deal_hash_key FROM hashed_staging
    UNION SELECT 'product_deal_hash_key', json_array(product_base_id, deal_name), product_deal_hash_key
    FROM hashed_staging
    UNION SELECT 'product_hash_diff', json_array(product_name, price, revenue), product_hash_diff FROM hashed_staging
    UNION SELECT 'revenue_hash_diff', json_array(revenue, sale_month, quantity), revenue_hash_diff FROM hashed_staging
)
SELECT hash_name, count(*) AS inputs, inputs - count(DISTINCT hash_value) AS collisions,
    inputs * (inputs - 1) / pow(2, 61) AS expected_collisions
FROM hashed GROUP BY hash_name
