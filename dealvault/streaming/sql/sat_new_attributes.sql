-- uses: upserts
WITH steps AS (
    SELECT *, row_number() OVER product AS step,
        lead(change_time, 1, TIMESTAMP '9999-12-31 23:59:59') OVER product AS next_time
    FROM upserts WINDOW product AS (PARTITION BY product_base_id ORDER BY change_time, arrival)
), sightings AS (
    SELECT product_base_id, field.key AS field_name, field.value ->> '$' AS field_value, step, change_time, next_time,
        step - row_number() OVER (PARTITION BY product_base_id, field_name, field_value ORDER BY step) AS island
    FROM steps, json_each(record) AS field
    WHERE field.type != 'NULL' AND NOT map_contains(texts, field.key)
        AND field.key NOT IN ('change_timestamp', 'operation_type')
)
SELECT product_base_id, ('0x' || left(md5(product_base_id::VARCHAR), 15))::BIGINT AS product_hash_key, field_name,
    (row_number() OVER (PARTITION BY product_base_id, field_name ORDER BY min(step)))::INT AS version_no, field_value,
    min(change_time) AS valid_from, max(next_time) AS valid_to
FROM sightings GROUP BY product_base_id, field_name, field_value, island
