-- uses: deal_members
SELECT a.deal_name AS deal_a, b.deal_name AS deal_b, a.products AS products_a, b.products AS products_b,
    count(*) AS shared, count(*) / (a.products + b.products - count(*)) AS jaccard
FROM deal_members AS a JOIN deal_members AS b USING (product_base_id)
WHERE a.deal_name < b.deal_name GROUP BY deal_a, deal_b, products_a, products_b
