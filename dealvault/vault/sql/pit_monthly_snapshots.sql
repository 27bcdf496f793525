-- uses: hashed_staging
WITH known AS (
    FROM generate_series(TIMESTAMP '2024-11-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) AS months(snapshot_time)
    JOIN hashed_staging ON load_date <= snapshot_time
), links AS (
    SELECT snapshot_time, product_deal_hash_key, product_hash_key, max(load_date) AS revenue_load_date
    FROM known GROUP BY ALL
), versions AS (
    SELECT snapshot_time, product_hash_key, max(load_date) AS product_load_date,
        arg_max(product_hash_diff, place) AS product_hash_diff
    FROM known GROUP BY ALL
)
SELECT * FROM links JOIN versions USING (snapshot_time, product_hash_key)
