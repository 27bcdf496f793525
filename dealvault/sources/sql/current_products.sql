-- uses: source_rows
SELECT * FROM source_rows
QUALIFY row_number() OVER (PARTITION BY product_base_id ORDER BY updated_at DESC, content DESC) = 1
