SELECT minute_ms, word, count(*) AS n,
       row_number() OVER (PARTITION BY minute_ms ORDER BY count(*) DESC, word)::INT AS rank
FROM (SELECT minute_ms, unnest(string_split(text, ' ')) AS word FROM lowercase_feed WHERE lang = 'en')
WHERE word <> ''
GROUP BY minute_ms, word
QUALIFY rank <= 20
