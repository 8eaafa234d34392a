SELECT (epoch_ms(received_at) // 60000 + 1) * 60000 AS batch_ms, 1::BIGINT AS n_files, sum(strlen(text) + 1)::BIGINT AS n_bytes
FROM tweets
WHERE text IS NOT NULL
GROUP BY 1
