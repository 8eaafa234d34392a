WITH pieces AS (
    SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS piece
    FROM archived_lines
    WHERE line = '' OR rtrim(line, ' ') <> ''
)
SELECT lower(regexp_replace(replace(piece, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS word,
       count(*) AS n
FROM pieces
GROUP BY word
