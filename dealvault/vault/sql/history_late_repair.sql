-- uses: hashed_staging
WITH before_merge AS (
    SELECT *, lead(load_date, 1, TIMESTAMP '9999-12-31 23:59:59')
        OVER (PARTITION BY product_hash_key ORDER BY load_date) AS old_end_date
    FROM (SELECT DISTINCT product_hash_key, load_date FROM hashed_staging WHERE record_source = 'cdc_kafka')
), after_merge AS (
    SELECT *, lead(load_date, 1, TIMESTAMP '9999-12-31 23:59:59')
        OVER (PARTITION BY product_hash_key ORDER BY load_date) AS new_end_date
    FROM (SELECT DISTINCT product_hash_key, load_date FROM hashed_staging)
)
SELECT product_hash_key, load_date, if(old_end_date IS NULL, 'inserted', 'shortened') AS merge_action,
    old_end_date, new_end_date
FROM after_merge LEFT JOIN before_merge USING (product_hash_key, load_date)
WHERE old_end_date IS DISTINCT FROM new_end_date
