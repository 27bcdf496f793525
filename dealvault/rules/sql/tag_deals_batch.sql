-- uses: source_rows, batch_tags
SELECT product_base_id, updated_at, price, deal_name
FROM source_rows JOIN batch_tags ON content_id = md5_number(content)
