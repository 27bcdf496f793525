-- uses: final_figures
SELECT deal_name, sale_month, count(*) AS products, count(*) FILTER (quantity > 0) AS selling_products,
    sum(revenue)::DECIMAL(28, 2) AS revenue, sum(quantity)::BIGINT AS quantity,
    sum(revenue) / nullif(sum(quantity), 0) AS unit_revenue
FROM final_figures GROUP BY ALL
