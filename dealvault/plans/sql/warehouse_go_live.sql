-- uses: source_rows, batch_tags, tagged_upserts
WITH loaded AS (
    SELECT product_base_id, deal_name, content, TIMESTAMP '2025-05-15' AS load_date, 'initial' AS flow
    FROM source_rows JOIN batch_tags ON content_id = md5_number(content) WHERE updated_at <= TIMESTAMP '2025-05-15'
), offers AS (
    SELECT product_base_id, deal_name, content, msg_timestamp, if(change_time <= TIMESTAMP '2025-05-15' AND EXISTS (
        FROM loaded WHERE loaded.deal_name = offer.deal_name AND loaded.content = offer.content
    ), 'dropped', 'cdc')
    FROM tagged_upserts AS offer WHERE is_first
)
SELECT ('0x' || left(md5(concat(product_base_id, '||', deal_name)), 15))::BIGINT AS product_deal_hash_key,
    product_base_id, deal_name, count(*) FILTER (flow = 'initial') AS initial_rows,
    count(*) FILTER (flow = 'cdc') AS cdc_rows, count(*) FILTER (flow = 'dropped') AS overlap_dropped,
    max(load_date) FILTER (flow != 'dropped') AS last_load_date
FROM (FROM loaded UNION ALL FROM offers) GROUP BY product_base_id, deal_name
