-- uses: messages
SELECT partition_id, msg_offset, msg_timestamp, msg_key, msg_value, status AS reason,
    CASE status WHEN 'missing_field' THEN missing WHEN 'bad_type' THEN unreadable END AS field_name
FROM messages WHERE status IN ('malformed', 'unknown_op', 'missing_field', 'bad_type')
