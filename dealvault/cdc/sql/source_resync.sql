-- uses: current_products, last_logged
WITH repairs AS (
    SELECT source.* EXCLUDE (created_at, updated_at, content), if(operation_type != 'd', 'u', 'c') AS operation_type,
        change_timestamp
    FROM current_products AS source LEFT JOIN last_logged AS logged USING (product_base_id)
    WHERE logged.content IS NULL
        OR if(logged.operation_type = 'd', change_timestamp < updated_at, source.content != logged.content)
    UNION ALL SELECT * EXCLUDE (content) REPLACE ('d' AS operation_type)
    FROM (FROM last_logged WHERE operation_type != 'd') ANTI JOIN current_products USING (product_base_id)
)
SELECT * REPLACE (greatest(TIMESTAMP '2025-07-01', change_timestamp + INTERVAL 1 SECOND) AS change_timestamp)
FROM repairs
