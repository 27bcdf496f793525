-- uses: two_runs
WITH candidates AS (
    SELECT deal_hash_key, deal_name AS deal_business_key, max(load_date) AS load_date,
        max(record_source) AS record_source, run_no
    FROM two_runs GROUP BY run_no, deal_hash_key, deal_name, product_base_id
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY deal_hash_key ORDER BY run_no, load_date, record_source DESC) = 1
