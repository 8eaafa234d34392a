SELECT written_ms AS minute_ms, hashtag, count(*) AS n,
       count(*) FILTER (received_ms > written_ms + 70000) AS n_late
FROM (SELECT hashtag, received_ms, created_ms // 60000 * 60000 AS written_ms FROM entity_uses)
GROUP BY written_ms, hashtag
