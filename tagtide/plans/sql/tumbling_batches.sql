SELECT id, received_ms, batch_ms FROM feed
