SELECT partition_no, record_offset, is_valid AS is_good, id, hashtags, text, timestamp_ms FROM payloads
