SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY n DESC, hashtag)::INT AS rank
FROM english_windows
QUALIFY rank <= 10
