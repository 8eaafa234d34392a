SELECT hashtag, min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms,
       count(*) AS n_windows, min(rank) AS best_rank, max(n) AS peak_n
FROM (
    SELECT *, window_end_ms - 1000 * row_number() OVER (PARTITION BY hashtag ORDER BY window_end_ms) AS spell
    FROM english_top_ten
)
GROUP BY hashtag, spell
