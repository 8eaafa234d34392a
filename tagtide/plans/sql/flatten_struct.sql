SELECT id, hashtags, text, timestamp_ms FROM payloads WHERE is_valid
