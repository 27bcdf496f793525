-- uses: source_rows, record_tags
WITH firsts AS (
    FROM source_rows QUALIFY row_number() OVER (
        PARTITION BY product_base_id, product_name, price, revenue, sale_month ORDER BY updated_at, content
    ) = 1
)
SELECT ('0x' || left(md5(deal_name), 15))::BIGINT AS deal_hash_key, deal_name,
    count(DISTINCT product_base_id) AS links, count(*) AS staged_rows,
    min(updated_at) AS first_load_date, max(updated_at) AS last_load_date,
    bit_xor(DISTINCT ('0x' || left(md5(concat(product_name, '||', price, '||', revenue)), 15))::BIGINT) AS diff_xor
FROM firsts JOIN record_tags ON content_id = md5_number(content) GROUP BY ALL
