-- uses: hashed_staging, messages
WITH gone AS (
    SELECT product_base_id FROM messages WHERE status IN ('upsert', 'delete')
    GROUP BY ALL HAVING last(status ORDER BY change_time, arrival) = 'delete'
), staged AS (
    SELECT *, product_base_id NOT IN (FROM gone) AS stays FROM hashed_staging
), stored(table_name, hash_key, stays) AS (
    SELECT 'stg_products', product_hash_key, stays FROM staged
    UNION ALL SELECT DISTINCT 'hub_product', product_hash_key, stays FROM staged
    UNION ALL SELECT DISTINCT 'hub_deal', deal_hash_key, true FROM staged
    UNION ALL SELECT DISTINCT 'link_product_deal', product_deal_hash_key, stays FROM staged
    UNION ALL SELECT DISTINCT ON (content) 'sat_product_current', product_hash_key, stays FROM staged
    UNION ALL SELECT 'sat_product_deal_current', product_deal_hash_key, stays FROM staged
    UNION ALL SELECT DISTINCT ON (product_hash_key, product_hash_diff) 'sat_product_history', product_hash_key, stays
    FROM staged
), stored_tables(table_name) AS (
    VALUES ('stg_products'), ('hub_product'), ('hub_deal'), ('link_product_deal'), ('sat_product_current'),
        ('sat_product_deal_current'), ('sat_product_history')
)
SELECT table_name, count(hash_key) AS rows_before, count(*) FILTER (stays) AS rows_after,
    bit_xor(DISTINCT hash_key) FILTER (stays) AS key_xor
FROM stored_tables LEFT JOIN stored USING (table_name) GROUP BY ALL
