WITH counts AS (
    SELECT file_name, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_files,
           (SELECT count(DISTINCT file_name) FROM book_lines) AS all_files
    FROM book_words
    WHERE word <> ''
    GROUP BY file_name, word
)
SELECT file_name, word, n, n_files, n * ln(all_files / n_files) AS score,
       row_number() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, word)::INT AS rank
FROM counts
WHERE n_files < all_files
QUALIFY rank <= 10
