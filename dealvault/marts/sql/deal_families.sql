-- uses: deal_pair_overlap
WITH RECURSIVE neighbours AS (
    SELECT unnest([deal_a, deal_b]) AS reached, unnest([deal_b, deal_a]) AS neighbour
    FROM deal_pair_overlap WHERE shared * 3 >= least(products_a, products_b)
), reach(deal_name, products, reached) AS (
    SELECT deal_name, products, deal_name FROM deal_members
    UNION SELECT deal_name, products, neighbour FROM reach JOIN neighbours USING (reached)
)
SELECT reach.deal_name, reach.products, min(reached) AS family_name, count(DISTINCT reached) AS family_deals,
    count(DISTINCT product_base_id) AS family_products
FROM reach JOIN deal_members ON deal_members.deal_name = reached GROUP BY ALL
