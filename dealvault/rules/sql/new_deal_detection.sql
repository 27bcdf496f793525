-- uses: conditions
SELECT deal_name, CASE WHEN staged IS NULL THEN 'new' WHEN ruled IS NULL THEN 'retired' ELSE 'loaded' END AS status,
    coalesce(ruled, 0) AS conditions, coalesce(staged, 0) AS staged_rows
FROM (SELECT deal_name, count(*) AS ruled FROM conditions GROUP BY ALL)
FULL JOIN (SELECT deal_name, count(*) AS staged FROM stg_products GROUP BY ALL) USING (deal_name)
