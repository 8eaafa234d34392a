SELECT message_key, message_value, record_ms AS updated_ms
FROM messages
WHERE topic = 'topic' AND message_key IS NOT NULL
QUALIFY message_value IS NOT NULL AND row_number() OVER (
    PARTITION BY message_key ORDER BY record_ms DESC, partition_no DESC, record_offset DESC
) = 1
