-- uses: hashed_staging
SELECT * EXCLUDE (deal_name, deal_hash_key, product_deal_hash_key, revenue, sale_month, quantity)
FROM hashed_staging QUALIFY row_number() OVER (PARTITION BY product_base_id ORDER BY place DESC) = 1
