-- uses: sat_product_merged
SELECT *, (row_number() OVER versions)::INT AS version_no,
    coalesce(lead(load_date) OVER versions, TIMESTAMP '9999-12-31 23:59:59') AS load_end_date,
    (lead(load_date) OVER versions IS NULL)::INT AS is_current
FROM sat_product_merged WINDOW versions AS (PARTITION BY product_hash_key ORDER BY load_date, product_hash_diff)
