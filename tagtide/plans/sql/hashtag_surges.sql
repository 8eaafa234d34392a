WITH minutes AS (SELECT minute_ms, hashtag, count(*) AS n FROM entity_uses GROUP BY ALL)
SELECT now.minute_ms, now.hashtag, now.n, coalesce(sum(past.n), 0)::BIGINT AS n_before
FROM minutes AS now
LEFT JOIN minutes AS past
    ON past.hashtag = now.hashtag AND past.minute_ms BETWEEN now.minute_ms - 300000 AND now.minute_ms - 60000
WHERE now.n >= 5 AND now.minute_ms >= (SELECT min(minute_ms) + 300000 FROM feed)
GROUP BY now.minute_ms, now.hashtag, now.n
HAVING 5 * now.n >= 3 * n_before
