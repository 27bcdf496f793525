-- uses: source_rows
WITH ranked AS (
    SELECT *, (year(updated_at) * 100 + month(updated_at))::INT AS yyyymm,
        row_number() OVER (PARTITION BY yyyymm, product_base_id ORDER BY updated_at DESC, content DESC) = 1 AS kept
    FROM source_rows
)
SELECT yyyymm, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
    (sum(revenue) FILTER (kept))::DECIMAL(28, 2) AS revenue_total,
    (sum(quantity) FILTER (kept))::BIGINT AS quantity_total
FROM ranked GROUP BY ALL
