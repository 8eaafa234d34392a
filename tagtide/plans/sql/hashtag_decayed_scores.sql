SELECT hashtag, count(*) AS n, sum(pow(0.5, (now_ms - received_ms) / 60000)) AS score
FROM entity_uses, (SELECT max(received_ms) AS now_ms FROM feed)
GROUP BY hashtag
