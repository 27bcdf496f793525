-- uses: verdicts
SELECT content_id, rule_set, deal_name,
    (bool_and(in_batch) FILTER (NOT skipped_in_batch)) IS TRUE AS by_batch, bool_and(in_record) AS by_record
FROM verdicts GROUP BY ALL HAVING by_batch OR by_record
