-- uses: hashed_staging, verdicts
WITH links AS (
    SELECT product_base_id, deal_name, load_date, md5_number(content) AS content_id, 'old' AS rule_set
    FROM hashed_staging QUALIFY row_number() OVER (PARTITION BY product_base_id, deal_name ORDER BY place DESC) = 1
)
SELECT product_base_id, deal_name, load_date,
    CASE WHEN count(seq) = 0 THEN 'deal_removed' WHEN count(fault) > 0 THEN 'faulty_rule'
        ELSE 'condition_failed' END AS reason,
    string_agg(seq, ',' ORDER BY seq) FILTER (NOT in_record) AS failed_seqs
FROM links LEFT JOIN verdicts USING (content_id, rule_set, deal_name)
GROUP BY ALL HAVING bool_and(in_record) IS NOT TRUE
