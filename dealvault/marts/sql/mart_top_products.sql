-- uses: newest_staged, final_figures
SELECT deal_name, sale_month,
    (row_number() OVER (PARTITION BY deal_name, sale_month ORDER BY revenue DESC, product_base_id))::INT
        AS revenue_rank,
    product_base_id, product_name, revenue, quantity,
    revenue / nullif(sum(revenue) OVER (PARTITION BY deal_name, sale_month), 0) AS revenue_share
FROM final_figures JOIN newest_staged USING (product_base_id) WHERE month_start IS NOT NULL QUALIFY revenue_rank <= 10
