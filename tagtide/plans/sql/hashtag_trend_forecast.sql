WITH counts AS (
    SELECT hashtag, 10 - ((SELECT max(minute_ms) FROM feed) - minute_ms) // 60000 AS x, count(*) AS y
    FROM entity_uses
    GROUP BY hashtag, minute_ms
), points AS (
    SELECT hashtag, x, coalesce(y, 0) AS y
    FROM (SELECT hashtag, unnest(range(10)) AS x FROM counts GROUP BY hashtag)
    LEFT JOIN counts USING (hashtag, x)
)
SELECT hashtag, sum(y)::BIGINT AS n,
       (10 * sum(x * y) - sum(x) * sum(y)) / (10 * sum(x * x) - sum(x) * sum(x)) AS slope,
       avg(y) + slope * (10 - avg(x)) AS forecast
FROM points
GROUP BY hashtag
HAVING sum(y) >= 10
