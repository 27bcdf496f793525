SELECT *, count(*) OVER (PARTITION BY deal_name) AS products
FROM (SELECT DISTINCT product_base_id, deal_name FROM stg_products)
