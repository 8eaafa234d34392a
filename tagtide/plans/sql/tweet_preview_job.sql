SELECT batch_ms, row_number() OVER (PARTITION BY batch_ms ORDER BY received_ms, id)::INT AS place, text
FROM feed
QUALIFY place <= 10
