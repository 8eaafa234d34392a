SELECT (created_ms // 1000 + 1 + step) * 1000 AS window_end_ms, hashtag, count(*) AS n,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, hashtag)::INT AS rank
FROM token_uses, range(30) AS steps(step)
WHERE lang = 'en' AND received_ms - created_ms <= 10000
GROUP BY window_end_ms, hashtag
QUALIFY rank <= 10
