-- uses: newest_staged, final_figures
WITH shops AS (
    SELECT deal_name, shop_name, count(DISTINCT product_base_id) AS products, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM final_figures JOIN newest_staged USING (product_base_id) GROUP BY ALL
)
SELECT *, (row_number() OVER ranking)::INT AS shop_rank, revenue / nullif(sum(revenue) OVER deal, 0) AS share,
    sum(revenue) OVER ranking / nullif(sum(revenue) OVER deal, 0) AS cumulative_share
FROM shops WINDOW deal AS (PARTITION BY deal_name), ranking AS (PARTITION BY deal_name ORDER BY revenue DESC, shop_name)
