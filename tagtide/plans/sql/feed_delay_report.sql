SELECT minute_ms, count(*) AS n,
       count(*) FILTER (delay > 10000) AS n_late, count(*) FILTER (delay < 0) AS n_early,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_ms,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_ms,
       max(delay) AS max_ms
FROM (SELECT minute_ms, received_ms - created_ms AS delay FROM feed)
GROUP BY minute_ms
