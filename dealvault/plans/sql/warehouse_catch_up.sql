-- uses: messages, positions, record_tags
WITH runs(run_no, pause) AS (
    VALUES (1, TIMESTAMP '2025-06-06 12:00:00'), (2, TIMESTAMP '2025-06-06 12:05:00'), (3, TIMESTAMP 'infinity')
), ends AS (
    SELECT run_no, partition_id, committed_position,
        greatest(committed_position, max(msg_offset + 1) FILTER (msg_timestamp < pause)) AS position_after
    FROM runs, messages LEFT JOIN (FROM positions WHERE group_id = 'vault_loader') USING (partition_id)
    GROUP BY run_no, partition_id, committed_position
), spans AS (
    SELECT *, coalesce(
        lag(position_after) OVER (PARTITION BY partition_id ORDER BY run_no), committed_position
    ) AS position_before
    FROM ends
), staged AS (
    SELECT run_no, partition_id, product_base_id, deal_name FROM (
        FROM messages JOIN spans USING (partition_id)
        WHERE status = 'upsert' AND msg_offset < position_after AND (msg_offset < position_before) IS NOT TRUE
        QUALIFY row_number() OVER (
            PARTITION BY product_base_id, product_name, price, revenue, sale_month ORDER BY run_no, arrival
        ) = 1
    ) JOIN record_tags ON content_id = md5_number(content)
), links AS (
    SELECT min(run_no) AS run_no FROM (FROM staged UNION ALL BY NAME SELECT *, 0 AS run_no FROM stg_products)
    GROUP BY product_base_id, deal_name
)
SELECT run_no, partition_id, position_before, position_after,
    count(*) FILTER ((msg_offset < position_before) IS NOT TRUE) AS unread_before,
    count(*) FILTER ((msg_offset < position_after) IS NOT TRUE) AS unread_after,
    (SELECT count(*) FROM staged WHERE run_no = spans.run_no AND partition_id = spans.partition_id) AS staged_rows,
    (SELECT count(*) FROM links WHERE run_no <= spans.run_no) AS vault_links
FROM spans JOIN messages USING (partition_id) GROUP BY run_no, partition_id, position_before, position_after
