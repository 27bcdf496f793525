-- uses: hashed_staging, final_figures
WITH prices AS (
    SELECT product_base_id, load_date, arg_max(price, place) AS price FROM hashed_staging GROUP BY ALL
)
SELECT deal_name, sale_month, count(price) AS priced_products, count(*) - count(price) AS unpriced_products,
    coalesce(sum(revenue) FILTER (price IS NOT NULL), 0)::DECIMAL(28, 2) AS reported_revenue,
    coalesce(sum(quantity * price::DECIMAL(38, 2)), 0)::DECIMAL(38, 2) AS list_revenue
FROM final_figures ASOF LEFT JOIN prices
    ON final_figures.product_base_id = prices.product_base_id AND month_start + INTERVAL 1 MONTH > load_date
WHERE month_start IS NOT NULL GROUP BY ALL
