WITH series AS (
    SELECT unnest(generate_series(min(window_end_ms), (SELECT max(window_end_ms) FROM english_windows), 1000))
               AS window_end_ms,
           hashtag
    FROM english_windows
    GROUP BY hashtag
)
SELECT window_end_ms, hashtag, coalesce(n, 0) AS n
FROM series LEFT JOIN english_windows USING (window_end_ms, hashtag)
