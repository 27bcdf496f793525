-- uses: current_products, log_rows, upserts, hashed_staging
SELECT product_base_id, updated_at, logged_at, delivered_at, staged_at,
    CASE WHEN staged_at IS NOT NULL THEN 'staging' WHEN delivered_at IS NOT NULL THEN 'topic'
        WHEN logged_at IS NOT NULL THEN 'change_log' ELSE 'source' END AS furthest_stage
FROM current_products
LEFT JOIN (
    SELECT content, min(change_timestamp) AS logged_at FROM log_rows
    WHERE operation_type IN ('c', 'u', 'r') GROUP BY ALL
) USING (content)
LEFT JOIN (SELECT content, min(msg_timestamp) AS delivered_at FROM upserts GROUP BY ALL) USING (content)
LEFT JOIN (SELECT content, min(load_date) AS staged_at FROM hashed_staging GROUP BY ALL) USING (content)
