-- uses: messages
SELECT partition_id, msg_offset, product_base_id,
    ('0x' || left(md5(product_base_id::VARCHAR), 15))::BIGINT AS product_hash_key, 'd' AS operation_type,
    'cdc_kafka_delete' AS record_source, msg_timestamp AS load_date, change_time AS change_timestamp,
    (SELECT count(DISTINCT deal_name) FROM stg_products WHERE product_base_id = messages.product_base_id)
        AS linked_deals
FROM messages WHERE status = 'delete'
