WITH texts AS (
    SELECT id, text, created_ms, regexp_matches(text, '^RT @[A-Za-z0-9_]+: ') AS is_retweet
    FROM first_deliveries
    WHERE text IS NOT NULL
), originals AS (
    SELECT * FROM texts WHERE NOT is_retweet
), cascades AS (
    SELECT regexp_extract(text, '^RT @([A-Za-z0-9_]+): ', 1) AS handle,
           substr(text, length(handle) + 7) AS quote,
           length(text) = 140 AND ends_with(text, chr(8230)) AS is_cut,
           count(*) AS n_retweets, min(created_ms) AS first_ms, max(created_ms) AS last_ms
    FROM texts
    WHERE is_retweet
    GROUP BY text
), candidates AS (
    SELECT handle, quote, id, created_ms FROM cascades JOIN originals ON text = quote
    UNION ALL
    SELECT handle, quote, id, created_ms
    FROM (SELECT *, left(quote, -1) AS stem FROM cascades WHERE is_cut)
    JOIN originals ON starts_with(text, stem)
)
SELECT handle, quote, n_retweets, first_ms, last_ms, first(id ORDER BY created_ms, id) AS original_id
FROM cascades LEFT JOIN candidates USING (handle, quote)
GROUP BY ALL
