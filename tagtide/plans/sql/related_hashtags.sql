WITH sizes AS (SELECT hashtag, count(*) AS n FROM tag_members GROUP BY hashtag)
SELECT link.hashtag, other AS related, n_shared, n_shared / (a.n + b.n - n_shared) AS similarity,
       row_number() OVER (PARTITION BY link.hashtag ORDER BY similarity DESC, other)::INT AS rank
FROM tag_links AS link
JOIN sizes AS a ON a.hashtag = link.hashtag
JOIN sizes AS b ON b.hashtag = link.other
WHERE n_shared >= 2
QUALIFY rank <= 5
