SELECT word, count(*) AS n, word || ' ' || count(*) AS shown
FROM book_words
GROUP BY word
ORDER BY word
LIMIT 20
