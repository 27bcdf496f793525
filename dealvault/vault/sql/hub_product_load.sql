-- uses: two_runs
WITH candidates AS (
    SELECT product_hash_key, product_base_id AS product_business_key, max(load_date) AS load_date,
        max(record_source) AS record_source, run_no
    FROM two_runs GROUP BY run_no, product_hash_key, product_base_id, content
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY product_hash_key ORDER BY run_no, load_date, record_source DESC) = 1
