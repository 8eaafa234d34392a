-- Every pair of hashtags with a tweet in common, in both directions.
SELECT a.hashtag, b.hashtag AS other, count(*) AS n_shared
FROM tag_members AS a JOIN tag_members AS b ON a.id = b.id AND a.hashtag <> b.hashtag
GROUP BY ALL
