SELECT batch_ms + 1000 * step AS window_end_ms, hashtag, count(*) AS n,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, hashtag)::INT AS rank
FROM token_uses, range(300) AS steps(step)
WHERE lang = 'en'
GROUP BY window_end_ms, hashtag
QUALIFY rank <= 10
