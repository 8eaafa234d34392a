SELECT minute_ms, count(*) AS n_archived, sum(text_length)::BIGINT AS n_chars, max(text_length) AS longest,
       count(*) FILTER (lang = 'en' AND len(hashtag_entities) > 0) AS n_published
FROM feed
WHERE text IS NOT NULL
GROUP BY minute_ms
