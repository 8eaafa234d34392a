SELECT batch_ms, count(*) AS n_tweets, sum(text_length)::BIGINT AS n_chars, max(text_length) AS longest
FROM feed
WHERE text IS NOT NULL
GROUP BY batch_ms
