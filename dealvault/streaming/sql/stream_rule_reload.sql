-- uses: log_rows, matches
SELECT rule_set, deal_name, count(*) AS changes, count(DISTINCT product_base_id) AS products,
    min(change_timestamp) AS first_change, max(change_timestamp) AS last_change
FROM log_rows JOIN matches ON content_id = md5_number(content)
WHERE by_record AND operation_type IN ('c', 'u', 'r') AND rule_set = if(change_timestamp < '2025-06-01', 'old', 'new')
GROUP BY ALL
