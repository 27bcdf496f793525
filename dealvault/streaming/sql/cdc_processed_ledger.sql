-- uses: tagged_upserts
SELECT time_bucket(INTERVAL 5 MINUTE, msg_timestamp) AS batch_start, status AS kind, deal_name, count(*) AS records,
    count(DISTINCT product_base_id) AS products, min(change_time) AS first_change, max(change_time) AS last_change
FROM (FROM tagged_upserts UNION ALL BY NAME SELECT *, 'unknown' AS deal_name FROM messages WHERE status = 'delete')
GROUP BY ALL
