WITH uses AS (
    SELECT unnest(list_distinct(tags)) AS hashtag, lang, created_ms, created_ms // 60000 * 60000 AS written_ms
    FROM first_deliveries
), peaks AS (
    SELECT hashtag, written_ms AS peak_minute_ms, count(*) AS peak_n
    FROM uses
    GROUP BY hashtag, written_ms
    QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY count(*) DESC, written_ms) = 1
)
SELECT hashtag, count(*) AS n_tweets, min(created_ms) AS first_ms, max(created_ms) AS last_ms,
       count(DISTINCT lang) AS n_langs, peak_minute_ms, peak_n
FROM uses JOIN peaks USING (hashtag)
GROUP BY hashtag, peak_minute_ms, peak_n
