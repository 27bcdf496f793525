-- uses: tagged_upserts
SELECT ('0x' || left(md5(concat(product_base_id, '||', deal_name)), 15))::BIGINT AS product_deal_hash_key,
    product_base_id, deal_name, count(*) AS staged_rows, min(msg_timestamp) AS first_load_date,
    max(msg_timestamp) AS last_load_date, arg_max(price, arrival) AS price, arg_max(revenue, arrival) AS revenue,
    coalesce(deletes, 0) AS delete_messages
FROM tagged_upserts
LEFT JOIN (SELECT product_base_id, count(*) AS deletes FROM messages WHERE status = 'delete' GROUP BY ALL)
    USING (product_base_id)
WHERE is_first GROUP BY ALL
