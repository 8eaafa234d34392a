WITH moments AS (
    SELECT hashtag, received_ms, count(*) AS n,
           received_ms - lag(received_ms) OVER (PARTITION BY hashtag ORDER BY received_ms) > 30000 AS starts
    FROM entity_uses
    GROUP BY hashtag, received_ms
)
SELECT hashtag, min(received_ms) AS first_ms, max(received_ms) AS last_ms, sum(n)::BIGINT AS n
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY hashtag ORDER BY received_ms) AS burst FROM moments)
GROUP BY hashtag, burst
