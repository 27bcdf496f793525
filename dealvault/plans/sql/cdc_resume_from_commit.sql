-- uses: messages, positions, record_tags
WITH starts AS (
    SELECT partition_id, committed_position AS start_offset FROM (SELECT DISTINCT partition_id FROM cdc_messages)
    LEFT JOIN (FROM positions WHERE group_id = 'vault_loader') USING (partition_id)
), unread AS (
    SELECT partition_id, msg_offset, status, if(status = 'upsert' AND arrival = min(arrival) OVER (
        PARTITION BY status, product_base_id, product_name, price, revenue, sale_month
    ), md5_number(content), NULL) AS content_id
    FROM messages JOIN starts USING (partition_id) WHERE (msg_offset < start_offset) IS NOT TRUE
)
SELECT partition_id, start_offset, count(msg_offset) AS messages, count(*) FILTER (status = 'upsert') AS upserts,
    count(*) FILTER (status = 'delete') AS deletes, coalesce(sum(deals), 0)::BIGINT AS staged_rows,
    coalesce(max(msg_offset) + 1, start_offset) AS next_offset
FROM starts LEFT JOIN unread USING (partition_id)
LEFT JOIN (SELECT content_id, count(*) AS deals FROM record_tags GROUP BY ALL) USING (content_id)
GROUP BY partition_id, start_offset
