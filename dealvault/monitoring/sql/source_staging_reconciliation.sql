-- uses: source_rows, hashed_staging, conditions, batch_tags
WITH current_then AS (
    FROM source_rows WHERE updated_at < '2025-05-04'
    QUALIFY row_number() OVER (PARTITION BY product_base_id ORDER BY updated_at DESC, content DESC) = 1
), due AS (
    SELECT product_base_id, deal_name, content AS wanted
    FROM current_then JOIN batch_tags ON content_id = md5_number(content)
), held AS (
    SELECT product_base_id, deal_name, arg_max(content, place) AS kept
    FROM hashed_staging WHERE load_date < '2025-05-04' GROUP BY ALL
)
SELECT deal_name, count(wanted) AS expected, count(*) FILTER (wanted = kept) AS in_sync,
    count(*) FILTER (wanted != kept) AS stale, count(*) FILTER (kept IS NULL) AS missing,
    count(*) FILTER (wanted IS NULL) AS extra
FROM due FULL JOIN held USING (product_base_id, deal_name)
WHERE deal_name IN (SELECT deal_name FROM conditions) GROUP BY ALL HAVING count(kept) > 0
