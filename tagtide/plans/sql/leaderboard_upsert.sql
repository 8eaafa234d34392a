SELECT hashtag, count(*) AS n, min(record_ms) AS first_ms, max(record_ms) AS last_ms
FROM payload_uses
GROUP BY hashtag
