SELECT id, received_ms, text_length, max(text_length) OVER (ORDER BY received_ms, id) AS longest_so_far
FROM feed
WHERE text IS NOT NULL
