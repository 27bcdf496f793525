-- uses: decoded_bodies, messages, record_tags
WITH corrections AS (
    SELECT *, CASE WHEN reason IS NULL THEN 'not_quarantined'
        WHEN min(arrival) FILTER (status IN ('upsert', 'delete')) OVER message < arrival THEN 'already_released'
        WHEN status = 'delete' THEN 'delete_recorded' WHEN status != 'upsert' THEN 'still_rejected' END AS verdict
    FROM (FROM decoded_bodies WHERE correction_id IS NOT NULL) LEFT JOIN (
        SELECT partition_id, msg_offset, status AS reason FROM messages
        WHERE status NOT IN ('upsert', 'delete', 'tombstone')
    ) USING (partition_id, msg_offset)
    WINDOW message AS (PARTITION BY partition_id, msg_offset)
), firsts AS (
    SELECT min(arrival) AS arrival, 'accepted' AS novelty
    FROM (FROM messages WHERE status = 'upsert' UNION ALL BY NAME FROM corrections WHERE verdict IS NULL)
    GROUP BY product_base_id, product_name, price, revenue, sale_month
)
SELECT correction_id, partition_id, msg_offset, reason, status,
    if(status IN ('upsert', 'delete'), product_base_id, NULL) AS product_base_id,
    coalesce(verdict, novelty, 'duplicate') AS outcome, if(outcome = 'accepted', coalesce(deals, 0), 0) AS staged_rows
FROM corrections LEFT JOIN firsts USING (arrival)
LEFT JOIN (SELECT content_id, count(*) AS deals FROM record_tags GROUP BY ALL) ON content_id = md5_number(content)
