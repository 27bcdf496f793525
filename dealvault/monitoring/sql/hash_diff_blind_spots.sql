-- uses: source_rows
WITH versions AS (
    SELECT DISTINCT product_base_id, updated_at, content, concat(product_name, '||', price, '||', revenue) AS watched,
        [product_description, category, brand, product_rating::VARCHAR, product_image, shop_name, shop_link] AS cells
    FROM source_rows
), pairs AS (
    SELECT *, watched = lag(watched) OVER timeline AS unseen, lag(cells) OVER timeline AS cells_before
    FROM versions WINDOW timeline AS (PARTITION BY product_base_id ORDER BY updated_at, content)
), changed AS (
    FROM (SELECT *, unnest(range(1, 8)) AS place FROM pairs WHERE unseen IS NOT NULL)
    WHERE cells[place] IS DISTINCT FROM cells_before[place]
), attributes AS (
    SELECT unnest(range(1, 8)) AS place, unnest([
        'product_description', 'category', 'brand', 'product_rating', 'product_image', 'shop_name', 'shop_link'
    ]) AS attribute_name
)
SELECT attribute_name, count(unseen) AS changes, count(*) FILTER (unseen) AS unseen_changes,
    count(DISTINCT product_base_id) FILTER (unseen) AS products_affected
FROM attributes LEFT JOIN changed USING (place) GROUP BY ALL
