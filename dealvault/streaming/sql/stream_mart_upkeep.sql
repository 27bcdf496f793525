-- uses: upserts, record_tags
WITH standing AS (
    FROM upserts WHERE NOT EXISTS (
        FROM messages WHERE status = 'delete' AND product_base_id = upserts.product_base_id
            AND (change_time, arrival) > (upserts.change_time, upserts.arrival)
    )
    QUALIFY row_number() OVER (PARTITION BY product_base_id, sale_month ORDER BY change_time DESC, arrival DESC) = 1
)
SELECT deal_name, sale_month, count(*) AS products, sum(revenue)::DECIMAL(28, 2) AS revenue,
    sum(coalesce(quantity, 0))::BIGINT AS quantity
FROM standing JOIN record_tags ON content_id = md5_number(content) GROUP BY ALL
