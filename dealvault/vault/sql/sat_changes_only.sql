-- uses: hashed_staging
WITH loads AS (
    FROM hashed_staging QUALIFY row_number() OVER (PARTITION BY product_base_id, load_date ORDER BY place DESC) = 1
), kept AS (
    SELECT *, row_number() OVER timeline AS load_no, count(*) OVER (PARTITION BY product_base_id) AS load_count
    FROM loads WINDOW timeline AS (PARTITION BY product_base_id ORDER BY load_date)
    QUALIFY lag(product_hash_diff) OVER timeline IS DISTINCT FROM product_hash_diff
)
SELECT product_hash_key, load_date, product_hash_diff, product_name, price,
    (row_number() OVER versions)::INT AS version_no,
    coalesce(lead(load_date) OVER versions, TIMESTAMP '9999-12-31 23:59:59') AS load_end_date,
    coalesce(lead(load_no) OVER versions, load_count + 1) - load_no AS sightings
FROM kept WINDOW versions AS (PARTITION BY product_base_id ORDER BY load_date)
