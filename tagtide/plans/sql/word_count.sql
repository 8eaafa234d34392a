SELECT word, count(*) AS n FROM book_words GROUP BY word
