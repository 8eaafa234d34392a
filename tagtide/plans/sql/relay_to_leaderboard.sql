SELECT hashtag, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, hashtag) AS rank
FROM entity_uses
WHERE text IS NOT NULL
GROUP BY hashtag
