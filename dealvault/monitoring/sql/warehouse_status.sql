SELECT 'products' AS table_name, count(*) AS row_count, max(updated_at) AS newest FROM products
UNION ALL SELECT 'product_changes_log', count(*), max(change_timestamp) FROM product_changes_log
UNION ALL SELECT 'stg_products', count(*), max(load_date) FROM stg_products
UNION ALL SELECT 'hub_product', count(*), max(since)
FROM (SELECT min(load_date) AS since FROM stg_products GROUP BY product_base_id)
UNION ALL SELECT 'hub_deal', count(*), max(since)
FROM (SELECT min(load_date) AS since FROM stg_products GROUP BY deal_name)
UNION ALL SELECT 'link_product_deal', count(*), max(since)
FROM (SELECT min(load_date) AS since FROM stg_products GROUP BY product_base_id, deal_name)
