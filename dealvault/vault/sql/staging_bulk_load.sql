-- uses: hashed_staging
SELECT deal_name, count(*) AS row_count, count(DISTINCT product_base_id) AS products,
    min(load_date) AS first_load_date, max(load_date) AS last_load_date,
    sum(revenue)::DECIMAL(28, 2) AS revenue_total, bit_xor(DISTINCT product_deal_hash_key) AS link_xor
FROM hashed_staging GROUP BY ALL
