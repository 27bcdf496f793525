SELECT deal_name, record_source, count(*) AS row_count, min(load_date) AS first_load_date,
    max(load_date) AS last_load_date
FROM stg_products GROUP BY ALL
