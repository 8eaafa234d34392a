SELECT hashtag, count(DISTINCT tweet_id) AS n, row_number() OVER (ORDER BY n DESC, hashtag) AS rank
FROM payload_uses
WHERE tweet_id IS NOT NULL
GROUP BY hashtag
