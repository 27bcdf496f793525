-- uses: messages
SELECT field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string' WHEN field.type IN ('BOOLEAN', 'ARRAY', 'OBJECT')
        THEN lower(field.type) ELSE 'number' END AS json_type,
    count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
    map_contains(texts, field.key) OR field.key IN ('change_timestamp', 'operation_type') AS expected
FROM (FROM messages WHERE json_type(record) = 'OBJECT'), json_each(record) AS field
WHERE field.type != 'NULL' GROUP BY ALL
