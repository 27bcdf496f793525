SELECT operation_type, count(*) AS row_count, count(DISTINCT product_base_id) AS products,
    min(change_timestamp) AS first_change, max(change_timestamp) AS last_change,
    operation_type IN ('c', 'u', 'r', 'd') AS known
FROM product_changes_log GROUP BY ALL
