-- uses: hashed_staging
SELECT product_base_id, deal_name, load_date, product_hash_key, deal_hash_key, product_deal_hash_key,
    product_hash_diff, revenue_hash_diff
FROM hashed_staging
