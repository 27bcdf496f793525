-- uses: current_products, conditions, verdicts
WITH numbered AS (
    SELECT rule_set, deal_name, seq, 1 + count(*) FILTER (logical_operator = 'OR')
        OVER (PARTITION BY deal_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS group_no
    FROM conditions
), alternatives AS (
    SELECT product_base_id, deal_name, group_no, bool_and(in_record) AS holds
    FROM current_products JOIN verdicts ON content_id = md5_number(content)
    JOIN numbered USING (rule_set, deal_name, seq) GROUP BY ALL
)
SELECT product_base_id, deal_name, (min(group_no) FILTER (holds))::INT AS first_group, bool_and(holds) AS and_only
FROM alternatives GROUP BY ALL HAVING bool_or(holds)
