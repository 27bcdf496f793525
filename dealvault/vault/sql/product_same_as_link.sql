WITH RECURSIVE traits AS (
    SELECT product_base_id AS id, [product_image] AS trait FROM products WHERE product_image != ''
    UNION SELECT product_base_id, [shop_name, product_name] FROM products
), telling AS (
    FROM traits QUALIFY count(*) OVER (PARTITION BY trait) <= 20
), edges AS (
    SELECT DISTINCT one.id AS reached, other.id AS neighbour FROM telling AS one JOIN telling AS other USING (trait)
), reach(product_base_id, reached) AS (
    SELECT product_base_id, product_base_id FROM products
    UNION SELECT product_base_id, neighbour FROM reach JOIN edges USING (reached)
)
SELECT product_base_id, ('0x' || left(md5(product_base_id::VARCHAR), 15))::BIGINT AS product_hash_key,
    min(reached) AS master_product_id, ('0x' || left(md5(min(reached)::VARCHAR), 15))::BIGINT AS master_hash_key,
    count(DISTINCT reached) AS group_size
FROM reach GROUP BY product_base_id
