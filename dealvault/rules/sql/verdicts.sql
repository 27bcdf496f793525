-- uses: all_conditions, source_rows, log_rows, hashed_staging, decoded_bodies
-- Every content that occurs anywhere against every condition, in both dialects.
WITH contents AS (
    SELECT DISTINCT ON (content) * FROM (
        FROM source_rows UNION ALL BY NAME FROM log_rows
        UNION ALL BY NAME FROM hashed_staging UNION ALL BY NAME FROM decoded_bodies WHERE status = 'upsert'
    )
), cells AS (
    SELECT md5_number(content) AS content_id, unnest([
        {rule_column: 'product_base_id', cell: product_base_id::VARCHAR},
        {rule_column: 'product_name', cell: product_name},
        {rule_column: 'product_description', cell: product_description},
        {rule_column: 'category', cell: category},
        {rule_column: 'brand', cell: brand},
        {rule_column: 'product_rating', cell: try_cast(product_rating::DOUBLE AS DECIMAL(18, 2))::VARCHAR},
        {rule_column: 'product_image', cell: product_image},
        {rule_column: 'shop_name', cell: shop_name},
        {rule_column: 'shop_link', cell: shop_link},
        {rule_column: 'revenue', cell: revenue::VARCHAR},
        {rule_column: 'sale_month', cell: sale_month},
        {rule_column: 'price', cell: price::VARCHAR},
        {rule_column: 'quantity', cell: quantity::VARCHAR},
        {rule_column: 'none', cell: NULL}
    ], recursive := true)
    FROM contents
), tests AS (
    SELECT * REPLACE (if(fault IS NULL, rule_column, 'none') AS rule_column) FROM all_conditions
), outcomes AS (
    SELECT rule_set, deal_name, seq, fault, rule_column, cell,
        CASE rule_operator
            WHEN 'GREATER_THAN' THEN amount > numbers[1]
            WHEN 'LESS_THAN' THEN amount < numbers[1]
            WHEN 'BETWEEN' THEN amount BETWEEN numbers[1] AND numbers[2]
            ELSE list_contains(numbers, amount)
        END AS as_number,
        if(on_number, as_number, CASE rule_operator
            WHEN 'EQUALS' THEN cell = rule_value
            WHEN 'IN' THEN list_contains(items, cell)
            WHEN 'STARTS_WITH' THEN starts_with(cell, rule_value)
            WHEN 'ENDS_WITH' THEN ends_with(cell, rule_value)
            ELSE contains(
                ascii_lower, translate(rule_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            )
        END) IS TRUE AS in_batch,
        if(on_number, as_number, CASE rule_operator
            WHEN 'EQUALS' THEN unicode_lower = lower(rule_value)
            WHEN 'IN' THEN list_contains(lower_items, unicode_lower)
            WHEN 'STARTS_WITH' THEN starts_with(unicode_lower, lower(rule_value))
            WHEN 'ENDS_WITH' THEN ends_with(unicode_lower, lower(rule_value))
            ELSE contains(unicode_lower, lower(rule_value))
        END) IS TRUE AS in_record
    FROM tests JOIN (
        SELECT rule_column, cell, try_cast(cell AS DECIMAL(38, 12)) AS amount, lower(cell) AS unicode_lower,
            translate(cell, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ascii_lower
        FROM cells GROUP BY rule_column, cell
    ) USING (rule_column)
)
SELECT content_id, rule_set, deal_name, seq, fault, in_batch, in_record,
    fault IS NOT DISTINCT FROM 'unknown_operator' AS skipped_in_batch
FROM cells JOIN outcomes ON cells.rule_column = outcomes.rule_column AND cells.cell IS NOT DISTINCT FROM outcomes.cell
