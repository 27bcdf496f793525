-- uses: source_rows, log_rows
SELECT product_base_id, updated_at,
    ('0x' || left(md5(concat(product_name, '||', price, '||', revenue)), 15))::BIGINT AS product_hash_diff,
    logged_at, if(logged_at IS NULL, 'missed', 'late') AS verdict
FROM (SELECT DISTINCT * EXCLUDE (created_at) FROM source_rows WHERE updated_at >= '2025-04-01') AS versions
ASOF LEFT JOIN (
    SELECT content, change_timestamp AS logged_at FROM log_rows WHERE operation_type IN ('c', 'u', 'r')
) AS logged ON versions.content = logged.content AND updated_at <= logged_at
WHERE logged_at IS NULL OR logged_at > updated_at + INTERVAL 60 SECOND
