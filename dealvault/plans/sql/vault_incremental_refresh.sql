-- uses: hashed_staging
WITH seen AS (
    FROM (SELECT DISTINCT strftime(load_date, '%Y-%m') AS run_month FROM stg_products)
    JOIN hashed_staging ON strftime(load_date, '%Y-%m') <= run_month
), offered(run_month, table_name, row_key) AS (
    SELECT DISTINCT run_month, 'hub_product', [product_hash_key] FROM seen
    UNION ALL SELECT DISTINCT run_month, 'hub_deal', [deal_hash_key] FROM seen
    UNION ALL SELECT DISTINCT run_month, 'link_product_deal', [product_deal_hash_key] FROM seen
    UNION ALL SELECT run_month, 'sat_product_current', [product_hash_key, product_hash_diff, epoch_us(max(load_date))]
    FROM seen GROUP BY run_month, content, product_hash_key, product_hash_diff
    UNION ALL SELECT run_month, 'sat_product_deal_current',
        [product_deal_hash_key, revenue_hash_diff, epoch_us(load_date)] FROM seen
)
SELECT run_month, table_name, count(*) FILTER (added) AS rows_added,
    (sum(rows_added) OVER (PARTITION BY table_name ORDER BY run_month))::BIGINT AS rows_after
FROM (SELECT *, run_month = min(run_month) OVER (PARTITION BY table_name, row_key) AS added FROM offered)
GROUP BY run_month, table_name
