SELECT (time_ms // 60000 + 1 + step) * 60000 AS window_end_ms, path, count(*) AS n,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, path)::INT AS rank
FROM requests, range(5) AS steps(step)
WHERE path IS NOT NULL
GROUP BY window_end_ms, path
QUALIFY rank <= 10
