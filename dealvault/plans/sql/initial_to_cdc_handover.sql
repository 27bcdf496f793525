-- uses: source_rows, log_rows
WITH loaded AS (FROM source_rows WHERE updated_at <= '2025-04-15')
SELECT * EXCLUDE (created_at, updated_at, content), 'initial_load' AS record_source, updated_at AS change_time
FROM loaded
UNION SELECT * EXCLUDE (operation_type, change_timestamp, content), 'cdc_kafka', change_timestamp FROM log_rows
WHERE operation_type IN ('c', 'u', 'r') AND change_timestamp >= '2025-04-14'
    AND (change_timestamp > '2025-04-15' OR content NOT IN (SELECT content FROM loaded))
