SELECT hashtag, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, hashtag) AS rank
FROM payload_uses
GROUP BY hashtag
