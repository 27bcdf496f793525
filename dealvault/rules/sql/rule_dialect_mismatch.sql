-- uses: current_products, matches
SELECT product_base_id, deal_name, if(by_batch, 'batch', 'record') AS matched_by,
    min(seq) FILTER (if(by_batch, NOT in_record, NOT in_batch AND NOT skipped_in_batch)) AS first_seq
FROM current_products JOIN matches ON content_id = md5_number(content)
JOIN verdicts USING (content_id, rule_set, deal_name)
WHERE rule_set = 'old' AND by_batch != by_record GROUP BY ALL
