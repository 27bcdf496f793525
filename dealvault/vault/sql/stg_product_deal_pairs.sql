-- uses: hashed_staging
SELECT product_base_id, deal_name, product_hash_key, deal_hash_key, product_deal_hash_key,
    max(load_date) AS load_date, max(record_source) AS record_source
FROM hashed_staging GROUP BY ALL
