-- Token hashtag counts of English tweets for the 30 seconds before every second.
SELECT batch_ms + 1000 * step AS window_end_ms, hashtag, count(*) AS n
FROM token_uses, range(30) AS steps(step)
WHERE lang = 'en'
GROUP BY ALL
