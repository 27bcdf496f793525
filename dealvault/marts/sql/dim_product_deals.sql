-- uses: newest_staged, final_figures
SELECT product_deal_hash_key, product_base_id, deal_name, linked_since,
    product_name, product_description, category, brand, product_rating, product_image, shop_name, shop_link, price,
    sale_month, revenue, quantity
FROM (
    SELECT product_deal_hash_key, product_base_id, deal_name, min(load_date) AS linked_since
    FROM hashed_staging GROUP BY ALL
) JOIN newest_staged USING (product_base_id)
LEFT JOIN (
    FROM final_figures QUALIFY month_start = max(month_start) OVER (PARTITION BY product_base_id, deal_name)
) USING (product_base_id, deal_name)
