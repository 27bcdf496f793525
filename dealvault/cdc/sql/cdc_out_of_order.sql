-- uses: messages
SELECT partition_id, msg_offset, product_base_id, op, change_time, max(change_time) OVER earlier AS newest_seen,
    epoch_ms(newest_seen - change_time) AS behind_ms
FROM messages WHERE status IN ('upsert', 'delete')
WINDOW earlier AS (PARTITION BY product_base_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY change_time < newest_seen
