SELECT batch_ms + 1000 * step AS window_end_ms, count(*) AS n_tweets,
       sum(text_length)::BIGINT AS n_chars, (sum(text_length) // count(*))::BIGINT AS avg_length,
       max(text_length) AS longest
FROM feed, range(30) AS steps(step)
WHERE text IS NOT NULL
GROUP BY window_end_ms
