-- uses: upserts
SELECT msg_timestamp::DATE AS arrival_date, count(*) AS received, count(*) FILTER (status = 'tombstone') AS tombstones,
    count(*) FILTER (status = 'malformed') AS malformed, count(*) FILTER (status = 'unknown_op') AS unknown_op,
    count(*) FILTER (status = 'missing_field') AS missing_field, count(*) FILTER (status = 'bad_type') AS bad_type,
    count(*) FILTER (status = 'delete') AS deletes, count(*) FILTER (NOT is_first) AS duplicates,
    count(*) FILTER (is_first) AS accepted,
    (malformed + unknown_op + missing_field + bad_type) / received AS reject_rate
FROM messages LEFT JOIN (SELECT arrival, is_first FROM upserts) USING (arrival) GROUP BY arrival_date
