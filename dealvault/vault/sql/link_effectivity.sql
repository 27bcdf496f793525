-- uses: log_rows, record_tags
WITH changes AS (
    SELECT *,
        row_number() OVER (PARTITION BY product_base_id ORDER BY change_timestamp, operation_type, content) AS step
    FROM (SELECT DISTINCT * FROM log_rows WHERE operation_type IN ('c', 'u', 'r', 'd'))
), inside AS (
    SELECT *, step - row_number() OVER (PARTITION BY product_base_id, deal_name ORDER BY step) AS island
    FROM changes JOIN record_tags ON content_id = md5_number(content) WHERE operation_type != 'd'
), stays AS (
    SELECT product_base_id, deal_name, island, min(change_timestamp) AS valid_from, max(step) + 1 AS step
    FROM inside GROUP BY ALL
)
SELECT product_base_id, deal_name,
    (row_number() OVER (PARTITION BY product_base_id, deal_name ORDER BY island))::INT AS spell_no, valid_from,
    coalesce(change_timestamp, TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
    CASE WHEN operation_type = 'd' THEN 'deleted' WHEN operation_type != 'd' THEN 'unmatched' END AS end_reason
FROM stays LEFT JOIN changes USING (product_base_id, step)
