WITH daily AS (
    SELECT deal_name, load_date::DATE AS load_day, count(*) AS staged
    FROM stg_products WHERE record_source = 'cdc_kafka' GROUP BY ALL
), calendar AS (
    SELECT deal_name, unnest(generate_series(min(load_day), (SELECT max(load_day) FROM daily), INTERVAL 1 DAY))::DATE
        AS load_day
    FROM daily GROUP BY deal_name
), weeks AS (
    SELECT deal_name, load_day, coalesce(staged, 0) AS day_rows, (sum(staged) OVER week)::BIGINT AS prior_rows
    FROM calendar LEFT JOIN daily USING (deal_name, load_day)
    WINDOW week AS (PARTITION BY deal_name ORDER BY load_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER week = 7
)
SELECT *, CASE WHEN day_rows * 7 > prior_rows * 3 THEN 'spike' WHEN day_rows * 21 < prior_rows THEN 'drop' END AS alert
FROM weeks WHERE prior_rows >= 7 AND alert IS NOT NULL
