-- uses: positions
SELECT group_id, partition_id, committed_position, max(msg_offset) + 1 AS end_offset,
    greatest(end_offset - greatest(committed_position, min(msg_offset)), 0) AS offset_lag,
    count(*) FILTER ((msg_offset < committed_position) IS NOT TRUE) AS unread,
    min(msg_timestamp) FILTER ((msg_offset < committed_position) IS NOT TRUE) AS oldest_unread,
    (committed_position < min(msg_offset)) IS TRUE AS fell_behind,
    sum(unread) OVER (PARTITION BY group_id) > 0 AS group_has_work
FROM (
    SELECT *, unnest((SELECT list(DISTINCT group_id) FROM positions)) AS group_id
    FROM (SELECT DISTINCT partition_id, msg_offset, msg_timestamp FROM cdc_messages)
) LEFT JOIN positions USING (group_id, partition_id)
GROUP BY group_id, partition_id, committed_position
