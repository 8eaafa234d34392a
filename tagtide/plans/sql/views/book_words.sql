SELECT line_id, file_name, piece,
       lower(regexp_replace(replace(piece, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS word
FROM (
    SELECT *, unnest(string_split(rtrim(line, ' '), ' ')) AS piece
    FROM book_lines
    WHERE line = '' OR rtrim(line, ' ') <> ''
)
