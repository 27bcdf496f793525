WITH numbered AS (
    SELECT change_timestamp, product_base_id, row_number() OVER (ORDER BY change_timestamp, product_base_id) AS row_no,
        (row_no + 999) // 1000 AS poll_no
    FROM product_changes_log
), polls AS (
    SELECT poll_no, count(*) AS row_count, min(change_timestamp) AS first_timestamp,
        max(change_timestamp) AS mark_timestamp, arg_max(product_base_id, row_no) AS mark_product_id
    FROM numbered GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM numbered WHERE change_timestamp = mark_timestamp AND numbered.poll_no > polls.poll_no
) AS rows_at_risk
FROM polls
