-- uses: upserts
SELECT partition_id, msg_offset, field_name, product_base_id,
    texts_before[field_name] AS old_value, texts[field_name] AS new_value
FROM (SELECT *, unnest(map_keys(texts)) AS field_name FROM upserts)
WHERE op = 'u' AND json_type(body, 'before') = 'OBJECT' AND old_value IS DISTINCT FROM new_value
