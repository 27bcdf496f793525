-- uses: current_products
SELECT product_base_id, product_name, product_description, category, brand, product_rating, product_image,
    shop_name, shop_link, revenue, sale_month, price, quantity, updated_at, stored_rows
FROM current_products
JOIN (SELECT product_base_id, count(*) AS stored_rows FROM products GROUP BY ALL) USING (product_base_id)
