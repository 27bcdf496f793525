-- uses: two_runs
WITH candidates AS (
    SELECT content, product_hash_key, product_hash_diff,
        product_name, product_description, category, brand, product_rating, product_image, shop_name, shop_link, price,
        max(load_date) AS load_date, max(record_source) AS record_source, run_no
    FROM two_runs GROUP BY ALL
)
SELECT * EXCLUDE (content) FROM candidates
QUALIFY run_no = min(run_no) OVER (PARTITION BY product_hash_key, product_hash_diff, load_date)
