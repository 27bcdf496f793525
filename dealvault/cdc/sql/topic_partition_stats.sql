SELECT partition_id, min(msg_offset) AS beginning_offset, max(msg_offset) + 1 AS end_offset,
    end_offset - beginning_offset AS offset_span, count(DISTINCT msg_offset) AS messages,
    count(*) - messages AS redelivered, max(msg_timestamp) AS last_arrival,
    count(*) OVER () AS topic_partitions, (sum(offset_span) OVER ())::BIGINT AS topic_span
FROM cdc_messages GROUP BY partition_id
