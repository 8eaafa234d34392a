SELECT hashtag, count(*) AS n FROM payload_uses GROUP BY hashtag
