WITH paced AS (
    SELECT *, change_timestamp > lag(change_timestamp) OVER (PARTITION BY product_base_id ORDER BY change_timestamp)
        + INTERVAL 10 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM product_changes_log)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY product_base_id ORDER BY change_timestamp) AS burst
    FROM paced
)
SELECT product_base_id, min(change_timestamp) AS burst_start, max(change_timestamp) AS burst_end, count(*) AS changes,
    min(price) AS min_price, max(price) AS max_price
FROM numbered GROUP BY product_base_id, burst HAVING count(*) >= 3
