-- uses: log_rows
SELECT * FROM log_rows WHERE operation_type IN ('c', 'u', 'r', 'd')
QUALIFY row_number() OVER (
    PARTITION BY product_base_id ORDER BY change_timestamp DESC, operation_type DESC, content DESC
) = 1
