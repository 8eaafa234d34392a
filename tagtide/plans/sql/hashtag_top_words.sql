WITH tagged AS (
    SELECT unnest(list_distinct([p FOR p IN string_split(text, ' ') IF starts_with(p, '#')])) AS hashtag,
           lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS lowered
    FROM tweets
    WHERE lang = 'en'
)
SELECT hashtag, word, count(*) AS n,
       row_number() OVER (PARTITION BY hashtag ORDER BY count(*) DESC, word)::INT AS rank
FROM (SELECT hashtag, unnest(string_split(lowered, ' ')) AS word FROM tagged)
WHERE word <> '' AND NOT starts_with(word, '#')
GROUP BY hashtag, word
QUALIFY rank <= 5
