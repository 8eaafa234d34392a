WITH refreshes AS (SELECT DISTINCT record_ms // 60000 * 60000 + 60000 AS refresh_ms FROM payloads)
SELECT refresh_ms, hashtag, count(*) AS n,
       row_number() OVER (PARTITION BY refresh_ms ORDER BY count(*) DESC, hashtag)::INT AS rank
FROM refreshes JOIN payload_uses ON record_ms < refresh_ms
GROUP BY refresh_ms, hashtag
QUALIFY rank <= 20
