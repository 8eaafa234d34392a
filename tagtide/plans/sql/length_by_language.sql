SELECT CASE grouping(lang, minute_ms) WHEN 0 THEN 'minute' WHEN 1 THEN 'lang' ELSE 'all' END AS level,
       lang, minute_ms, count(*) AS n_tweets, sum(text_length)::BIGINT AS n_chars,
       (sum(text_length) // count(*))::BIGINT AS avg_length,
       min(text_length) AS shortest, max(text_length) AS longest
FROM feed
WHERE text IS NOT NULL
GROUP BY ROLLUP (lang, minute_ms)
HAVING count(*) > 0
