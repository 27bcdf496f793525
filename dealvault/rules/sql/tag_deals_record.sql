-- uses: log_rows, record_tags
SELECT product_base_id, change_timestamp, operation_type, coalesce(deals, []) AS deal_names,
    len(deal_names)::INT AS deal_count
FROM log_rows
LEFT JOIN (SELECT content_id, list(deal_name ORDER BY deal_name) AS deals FROM record_tags GROUP BY ALL)
    ON content_id = md5_number(content)
WHERE operation_type IN ('c', 'u', 'r')
