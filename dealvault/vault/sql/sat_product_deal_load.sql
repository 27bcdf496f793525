-- uses: two_runs
SELECT product_deal_hash_key, revenue_hash_diff, revenue, sale_month, quantity, load_date, record_source, run_no
FROM two_runs QUALIFY run_no = min(run_no) OVER (PARTITION BY product_deal_hash_key, revenue_hash_diff, load_date)
