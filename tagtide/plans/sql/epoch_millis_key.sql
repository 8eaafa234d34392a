SELECT id AS message_id, created_ms::VARCHAR AS message_key FROM feed WHERE text IS NOT NULL
