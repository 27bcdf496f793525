SELECT group_id, partition_id, last(committed_offset ORDER BY commit_timestamp, committed_offset) AS committed_position
FROM consumer_offsets GROUP BY ALL
