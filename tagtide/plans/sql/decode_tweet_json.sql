SELECT partition_no, record_offset, is_valid, id, hashtags, text, timestamp_ms FROM payloads
