SELECT lag(batch_ms) OVER (ORDER BY batch_ms) AS start_ms, batch_ms - 1000 AS end_ms,
       (end_ms - start_ms) // 1000 AS n_seconds, count(*) AS n_after
FROM feed
GROUP BY batch_ms
QUALIFY start_ms < end_ms
