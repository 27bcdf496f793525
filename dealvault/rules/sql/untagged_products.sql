-- uses: current_products, batch_tags
WITH flagged AS (
    SELECT product_base_id, revenue, lower(trim(category, E' \t\r\n')) AS category,
        lower(trim(coalesce(brand, ''), E' \t\r\n')) AS brand,
        md5_number(content) NOT IN (SELECT content_id FROM batch_tags) AS missed
    FROM current_products
)
SELECT category, brand, count(*) AS products, count(*) FILTER (missed) AS untagged,
    (sum(revenue) FILTER (missed))::DECIMAL(28, 2) AS untagged_revenue,
    first(product_base_id ORDER BY revenue DESC, product_base_id) FILTER (missed) AS top_product_id
FROM flagged GROUP BY ALL HAVING untagged > 0
