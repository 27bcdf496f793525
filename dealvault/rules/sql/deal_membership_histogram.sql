-- uses: current_products, batch_tags
WITH counted AS (
    SELECT product_base_id, revenue, count(deal_name)::INT AS deal_count
    FROM current_products LEFT JOIN batch_tags ON content_id = md5_number(content) GROUP BY ALL
)
SELECT deal_count, count(*) AS products, count(*) / (SELECT count(*) FROM counted) AS share,
    sum(revenue)::DECIMAL(28, 2) AS revenue
FROM counted GROUP BY deal_count
