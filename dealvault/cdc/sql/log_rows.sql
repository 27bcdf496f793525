-- The change log, with a key that compares and sorts like the business columns.
SELECT *, create_sort_key(
        product_base_id, 'ASC NULLS FIRST', product_name, 'ASC NULLS FIRST', product_description, 'ASC NULLS FIRST',
        category, 'ASC NULLS FIRST', brand, 'ASC NULLS FIRST', product_rating, 'ASC NULLS FIRST',
        product_image, 'ASC NULLS FIRST', shop_name, 'ASC NULLS FIRST', shop_link, 'ASC NULLS FIRST',
        revenue, 'ASC NULLS FIRST', sale_month, 'ASC NULLS FIRST', price, 'ASC NULLS FIRST', quantity, 'ASC NULLS FIRST'
    ) AS content
FROM product_changes_log
