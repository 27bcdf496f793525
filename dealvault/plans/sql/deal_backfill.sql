-- uses: source_rows, all_conditions, matches
WITH edited AS (
    SELECT DISTINCT deal_name FROM all_conditions
    GROUP BY deal_name, rule_column, rule_operator, rule_value HAVING count(DISTINCT rule_set) = 1
), reloaded AS (
    SELECT deal_name, product_base_id FROM stg_products ANTI JOIN edited USING (deal_name)
    UNION ALL SELECT deal_name, product_base_id
    FROM source_rows JOIN matches ON content_id = md5_number(content) JOIN edited USING (deal_name)
    WHERE rule_set = 'new' AND by_batch
)
SELECT deal_name, deal_name IN (FROM edited) AS changed,
    coalesce(sum(earlier), 0)::BIGINT AS rows_before, coalesce(sum(later), 0)::BIGINT AS rows_after,
    count(later) FILTER (earlier IS NULL) AS products_gained, count(earlier) FILTER (later IS NULL) AS products_lost
FROM (
    FROM (SELECT deal_name, product_base_id, count(*) AS earlier FROM stg_products GROUP BY ALL)
    FULL JOIN (SELECT *, count(*) AS later FROM reloaded GROUP BY ALL) USING (deal_name, product_base_id)
    FULL JOIN edited USING (deal_name)
) GROUP BY deal_name
