-- uses: hashed_staging
SELECT 1 AS run_no, * FROM hashed_staging WHERE load_date < '2025-03-01' UNION ALL SELECT 2, * FROM hashed_staging
