-- uses: log_rows
SELECT (product_base_id % 3 + 3) % 3 AS partition_id,
    row_number() OVER (PARTITION BY partition_id ORDER BY change_timestamp, operation_type, content) - 1 AS msg_offset,
    product_base_id::VARCHAR AS msg_key, * EXCLUDE (content)
FROM log_rows
