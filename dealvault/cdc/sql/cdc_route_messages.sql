-- uses: messages
SELECT partition_id, msg_offset, status, if(flat, 'flat', 'envelope') AS shape, op, product_base_id, change_time
FROM messages WHERE status IN ('upsert', 'delete')
UNION ALL BY NAME SELECT partition_id, msg_offset, status FROM messages WHERE status NOT IN ('upsert', 'delete')
