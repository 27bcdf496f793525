-- uses: hashed_staging
WITH vault(table_name, hash_key, hash_diff) AS (
    SELECT DISTINCT 'hub_product', product_hash_key, NULL::BIGINT FROM hashed_staging
    UNION ALL SELECT DISTINCT 'hub_deal', deal_hash_key, NULL FROM hashed_staging
    UNION ALL SELECT DISTINCT 'link_product_deal', product_deal_hash_key, NULL FROM hashed_staging
    UNION ALL SELECT DISTINCT ON (content) 'sat_product_current', product_hash_key, product_hash_diff
    FROM hashed_staging
    UNION ALL SELECT 'sat_product_deal_current', product_deal_hash_key, revenue_hash_diff FROM hashed_staging
    UNION ALL SELECT DISTINCT 'sat_product_history', product_hash_key, product_hash_diff FROM hashed_staging
), vault_tables(table_name) AS (
    VALUES ('hub_product'), ('hub_deal'), ('link_product_deal'), ('sat_product_current'),
        ('sat_product_deal_current'), ('sat_product_history')
)
SELECT table_name, count(hash_key) AS row_count, count(DISTINCT hash_key) AS key_count,
    bit_xor(DISTINCT hash_key) AS key_xor, bit_xor(DISTINCT hash_diff) AS diff_xor
FROM vault_tables LEFT JOIN vault USING (table_name) GROUP BY ALL
