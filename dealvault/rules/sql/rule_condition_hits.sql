-- uses: current_products, conditions, verdicts
WITH tested AS (
    SELECT deal_name, seq, in_batch, in_record,
        count(*) FILTER (NOT in_record) OVER (PARTITION BY product_base_id, deal_name) AS failures
    FROM current_products JOIN verdicts ON content_id = md5_number(content) WHERE rule_set = 'old'
)
SELECT deal_name, seq, rule_operator, count(*) FILTER (in_batch) AS batch_hits,
    count(*) FILTER (in_record) AS record_hits, count(*) FILTER (NOT in_record AND failures = 1) AS sole_blocked
FROM conditions LEFT JOIN tested USING (deal_name, seq) GROUP BY ALL
