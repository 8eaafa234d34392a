SELECT id, text, lang, created_ms, received_ms FROM first_deliveries
