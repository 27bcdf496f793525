SELECT product_base_id, deal_name, sale_month, revenue, quantity,
    CASE WHEN regexp_full_match(sale_month, '[0-9]{4}-(0[1-9]|1[0-2])')
        THEN make_date(left(sale_month, 4)::INT, right(sale_month, 2)::INT, 1) END AS month_start
FROM stg_products
QUALIFY row_number() OVER (
    PARTITION BY product_base_id, deal_name, sale_month ORDER BY load_date DESC, quantity DESC, revenue DESC
) = 1
