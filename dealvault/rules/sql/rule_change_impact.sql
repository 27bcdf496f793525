-- uses: current_products, all_conditions, matches
WITH deals AS (
    SELECT deal_name, CASE WHEN bool_and(rule_set = 'new') THEN 'added' WHEN bool_and(rule_set = 'old') THEN 'removed'
        ELSE 'edited' END AS deal_status
    FROM all_conditions GROUP BY ALL
)
SELECT product_base_id, deal_name, if(min(rule_set) = 'new', 'enters', 'leaves') AS effect, deal_status, revenue
FROM current_products JOIN matches ON content_id = md5_number(content) JOIN deals USING (deal_name)
WHERE by_batch GROUP BY ALL HAVING count(*) = 1
