-- The conditions of both workbooks, with their faults.
WITH sheets AS (
    SELECT 'old' AS rule_set, * FROM deal_rules UNION ALL SELECT 'new', * FROM deal_rules_next
), cleaned AS (
    SELECT rule_set, deal_name, seq, trim(rule_column, E' \t\r\n') AS rule_column,
        upper(trim(rule_operator, E' \t\r\n')) AS rule_operator, rule_value,
        coalesce(upper(trim(logical_operator, E' \t\r\n')), 'AND') AS logical_operator
    FROM sheets WHERE rule_column IS NOT NULL AND rule_operator IS NOT NULL
), itemised AS (
    SELECT *, rule_column IN ('product_base_id', 'product_rating', 'revenue', 'price', 'quantity') AS on_number,
        list_transform(
            if(rule_operator IN ('IN', 'BETWEEN'), string_split(rule_value, ','), [rule_value]),
            lambda item: trim(item, E' \t\r\n')
        ) AS items
    FROM cleaned
)
SELECT *, list_transform(items, lambda item: try_cast(item AS DECIMAL(38, 12))) AS numbers,
    list_transform(items, lambda item: lower(item)) AS lower_items,
    CASE
        WHEN rule_operator NOT IN (
            'EQUALS', 'IN', 'CONTAINS', 'STARTS_WITH', 'ENDS_WITH', 'GREATER_THAN', 'LESS_THAN', 'BETWEEN'
        ) THEN 'unknown_operator'
        WHEN NOT on_number AND rule_column NOT IN (
            'product_name', 'product_description', 'category', 'brand', 'product_image', 'shop_name', 'shop_link',
            'sale_month'
        ) THEN 'unknown_column'
        WHEN rule_value IS NULL THEN 'null_value'
        WHEN on_number AND rule_operator IN ('CONTAINS', 'STARTS_WITH', 'ENDS_WITH') THEN 'wrong_type'
        WHEN NOT on_number AND rule_operator IN ('GREATER_THAN', 'LESS_THAN', 'BETWEEN') THEN 'wrong_type'
        WHEN rule_operator = 'BETWEEN' AND len(items) != 2 THEN 'bad_value'
        WHEN on_number AND NOT list_bool_and(
            list_transform(items, lambda item: regexp_full_match(item, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
        ) THEN 'bad_value'
    END AS fault
FROM itemised
