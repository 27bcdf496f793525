-- uses: two_runs
SELECT product_deal_hash_key, product_hash_key, deal_hash_key, max(load_date) AS load_date,
    max(record_source) AS record_source, run_no
FROM two_runs GROUP BY run_no, product_deal_hash_key, product_hash_key, deal_hash_key
QUALIFY run_no = min(run_no) OVER (PARTITION BY product_deal_hash_key)
