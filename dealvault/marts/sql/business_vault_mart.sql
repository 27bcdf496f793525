-- uses: final_figures, conditions, last_logged, record_tags, product_same_as_link, newest_staged
WITH links AS (
    SELECT product_base_id, deal_name, sum(revenue) AS revenue, sum(quantity) AS quantity
    FROM final_figures SEMI JOIN conditions USING (deal_name) GROUP BY ALL
), judged AS (
    SELECT links.*, coalesce(master_product_id, product_base_id) AS master_product_id,
        newest.product_name, newest.price,
        operation_type IS NULL OR operation_type != 'd' AND EXISTS (
            FROM record_tags WHERE content_id = md5_number(last_logged.content) AND deal_name = links.deal_name
        ) AS live
    FROM links JOIN newest_staged AS newest USING (product_base_id)
    LEFT JOIN last_logged USING (product_base_id) LEFT JOIN product_same_as_link USING (product_base_id)
)
SELECT deal_name, master_product_id, count(*) FILTER (live) AS live_listings,
    count(*) FILTER (NOT live) AS ended_listings,
    (sum(revenue) FILTER (live))::DECIMAL(28, 2) AS revenue, (sum(quantity) FILTER (live))::BIGINT AS quantity,
    min(product_base_id) FILTER (live) AS lead_product_id,
    arg_min(product_name, product_base_id) FILTER (live) AS product_name,
    arg_min(price, product_base_id) FILTER (live) AS price
FROM judged GROUP BY deal_name, master_product_id HAVING live_listings > 0
