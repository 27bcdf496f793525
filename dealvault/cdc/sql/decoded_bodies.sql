-- Each message and then each correction once, with its number in arrival order, its status and its typed record.
WITH parsed AS (
    SELECT *, row_number() OVER (
            ORDER BY correction_id IS NOT NULL, msg_timestamp, correction_id, partition_id, msg_offset
        ) AS arrival,
        CASE WHEN json_valid(msg_value) THEN if(json_type(msg_value) = 'OBJECT', msg_value::JSON, NULL) END AS body
    FROM (FROM cdc_messages UNION BY NAME SELECT * RENAME (submitted_at AS msg_timestamp) FROM cdc_corrections)
), opened AS (
    SELECT *,
        (body ->> 'operation_type') IS NOT NULL
            AND coalesce(body ->> 'op', body ->> 'before', body ->> 'after') IS NULL AS flat,
        if(flat, body ->> 'operation_type', coalesce(body ->> 'op', 'c')) AS op,
        CASE WHEN flat THEN body WHEN op = 'd' THEN body -> 'before' ELSE body -> 'after' END AS record
    FROM parsed
), images AS (
    SELECT *, 'record' AS image FROM opened
    UNION ALL SELECT * REPLACE (body -> 'before' AS record), 'before' FROM opened
), numerals AS (
    SELECT *, list_transform(
        json_extract_string(record, ['product_base_id', 'quantity', 'change_timestamp']),
        lambda text: try_cast(regexp_extract(text, '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1) AS BIGINT)
    ) AS wholes, list_transform(
        json_extract_string(record, ['product_rating', 'revenue', 'price']),
        lambda text: regexp_extract(text, '^[ \t\r\n]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\r\n]*$', 1)
    ) AS numbers
    FROM images
), typed AS (
    SELECT * EXCLUDE (wholes, numbers), wholes[1] AS product_base_id, record ->> 'product_name' AS product_name,
        record ->> 'product_description' AS product_description, record ->> 'category' AS category,
        record ->> 'brand' AS brand, try_cast(numbers[1] AS FLOAT) AS product_rating,
        record ->> 'product_image' AS product_image, record ->> 'shop_name' AS shop_name,
        record ->> 'shop_link' AS shop_link, try_cast(numbers[2] AS DECIMAL(18, 2)) AS revenue,
        record ->> 'sale_month' AS sale_month, try_cast(numbers[3] AS DECIMAL(18, 2)) AS price, wholes[2] AS quantity,
        coalesce(epoch_ms(wholes[3]), msg_timestamp) AS change_time,
        MAP {
            'product_base_id': product_base_id::VARCHAR, 'product_name': product_name,
            'product_description': product_description, 'category': category, 'brand': brand,
            'product_rating': product_rating::DECIMAL(18, 2)::VARCHAR, 'product_image': product_image,
            'shop_name': shop_name, 'shop_link': shop_link, 'revenue': revenue::VARCHAR, 'sale_month': sale_month,
            'price': price::VARCHAR, 'quantity': quantity::VARCHAR
        } AS texts,
        CASE WHEN (record ->> 'product_base_id') IS NULL THEN 'product_base_id' WHEN op = 'd' THEN NULL
            WHEN product_name IS NULL THEN 'product_name' WHEN category IS NULL THEN 'category'
            WHEN (record ->> 'price') IS NULL THEN 'price' WHEN (record ->> 'revenue') IS NULL THEN 'revenue'
            WHEN sale_month IS NULL THEN 'sale_month' END AS missing,
        CASE WHEN product_base_id IS NULL THEN 'product_base_id' WHEN op = 'd' THEN NULL
            WHEN price IS NULL THEN 'price' WHEN revenue IS NULL THEN 'revenue' END AS unreadable
    FROM numerals
)
SELECT *, create_sort_key(
        product_base_id, 'ASC NULLS FIRST', product_name, 'ASC NULLS FIRST', product_description, 'ASC NULLS FIRST',
        category, 'ASC NULLS FIRST', brand, 'ASC NULLS FIRST', product_rating, 'ASC NULLS FIRST',
        product_image, 'ASC NULLS FIRST', shop_name, 'ASC NULLS FIRST', shop_link, 'ASC NULLS FIRST',
        revenue, 'ASC NULLS FIRST', sale_month, 'ASC NULLS FIRST', price, 'ASC NULLS FIRST', quantity, 'ASC NULLS FIRST'
    ) AS content,
    CASE WHEN coalesce(msg_value, '') = '' THEN 'tombstone' WHEN body IS NULL THEN 'malformed'
        WHEN op NOT IN ('c', 'u', 'r', 'd') THEN 'unknown_op' WHEN missing IS NOT NULL THEN 'missing_field'
        WHEN unreadable IS NOT NULL THEN 'bad_type' WHEN op = 'd' THEN 'delete' ELSE 'upsert' END AS status
FROM typed JOIN (SELECT arrival, texts AS texts_before FROM typed WHERE image = 'before') USING (arrival)
WHERE image = 'record'
