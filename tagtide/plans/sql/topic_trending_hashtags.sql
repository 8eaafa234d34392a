SELECT timestamp_ms - (timestamp_ms % 60000 + 60000) % 60000 + 60000 * (step + 1) AS window_end_ms,
       hashtag, count(*) AS n,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, hashtag)::INT AS rank
FROM payload_uses, range(5) AS steps(step)
WHERE timestamp_ms IS NOT NULL
GROUP BY window_end_ms, hashtag
QUALIFY rank <= 10
