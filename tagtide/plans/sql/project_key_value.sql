SELECT topic, partition_no, record_offset, message_key, message_value FROM messages
