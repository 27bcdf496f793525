SELECT partition_id, msg_key, msg_offset, msg_timestamp, msg_value, count(*) OVER same_key - 1 AS superseded
FROM (SELECT DISTINCT * FROM cdc_messages WHERE msg_key IS NOT NULL)
WINDOW same_key AS (PARTITION BY partition_id, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL
