WITH fields AS (
    SELECT column_name AS field_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE SELECT * EXCLUDE (created_at, updated_at) FROM products)
), cells AS (
    SELECT *, trim(cell, E' \t\r\n') AS trimmed, try_cast(cell AS DOUBLE) AS amount
    FROM (SELECT COLUMNS(* EXCLUDE (created_at, updated_at))::VARCHAR FROM products)
    UNPIVOT (cell FOR field_name IN (COLUMNS(*)))
)
SELECT field_name, (SELECT count(*) FROM products) AS row_count,
    (SELECT count(*) FROM products) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    if(is_text, count(*) FILTER (trimmed = ''), NULL) AS blank_count,
    if(is_text, count(*) FILTER (trimmed NOT IN ('', cell)), NULL) AS padded_count,
    if(is_text, max(length(cell))::INT, NULL) AS max_length,
    count(*) FILTER (CASE
        WHEN field_name = 'price' THEN amount <= 0
        WHEN field_name IN ('revenue', 'quantity') THEN amount < 0
        WHEN field_name = 'product_rating' THEN amount NOT BETWEEN 0 AND 5
        WHEN field_name = 'sale_month' THEN NOT regexp_full_match(cell, '[0-9]{4}-(0[1-9]|1[0-2])')
    END) AS invalid_count
FROM fields LEFT JOIN cells USING (field_name) GROUP BY field_name, is_text
