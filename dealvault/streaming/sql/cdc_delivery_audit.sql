-- uses: messages
WITH logged AS (
    SELECT product_base_id, change_timestamp AS change_time, operation_type, count(*) AS in_log
    FROM product_changes_log WHERE operation_type IN ('c', 'u', 'r', 'd') GROUP BY ALL
), delivered AS (
    SELECT product_base_id, change_time, op AS operation_type, count(*) AS on_topic
    FROM messages WHERE status IN ('upsert', 'delete') GROUP BY ALL
)
SELECT product_base_id, change_time, operation_type, coalesce(in_log, 0) AS log_rows, coalesce(on_topic, 0) AS messages,
    CASE WHEN in_log IS NULL THEN 'unlogged' WHEN on_topic > in_log THEN 'repeated' ELSE 'lost' END AS verdict
FROM logged FULL JOIN delivered USING (product_base_id, change_time, operation_type)
WHERE change_time >= '2025-05-01' AND in_log IS DISTINCT FROM on_topic
