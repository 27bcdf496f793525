WITH turns AS (
    SELECT *, if(operation_type = 'd', 'deleted', 'active') AS status
    FROM product_changes_log WHERE operation_type IN ('c', 'u', 'r', 'd')
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY product_base_id ORDER BY change_timestamp, operation_type)
)
SELECT ('0x' || left(md5(product_base_id::VARCHAR), 15))::BIGINT AS product_hash_key, product_base_id,
    row_number() OVER timeline AS period_no, status, change_timestamp AS valid_from,
    lead(change_timestamp, 1, TIMESTAMP '9999-12-31 23:59:59') OVER timeline AS valid_to
FROM turns WINDOW timeline AS (PARTITION BY product_base_id ORDER BY change_timestamp, operation_type)
