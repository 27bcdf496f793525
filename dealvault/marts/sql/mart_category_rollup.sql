-- uses: newest_staged, final_figures
WITH sales AS (
    SELECT product_base_id, deal_name, revenue, quantity, lower(trim(category, E' \t\r\n')) AS category,
        lower(trim(coalesce(brand, ''), E' \t\r\n')) AS brand
    FROM final_figures JOIN newest_staged USING (product_base_id)
)
SELECT deal_name, ['brand', 'category', NULL, 'deal'][grouping(category, brand) + 1] AS rollup_level, category, brand,
    count(DISTINCT product_base_id) AS products, sum(revenue)::DECIMAL(28, 2) AS revenue,
    sum(quantity)::BIGINT AS quantity
FROM sales GROUP BY deal_name, ROLLUP (category, brand)
