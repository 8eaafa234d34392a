-- DuckDB lower-cases letter by letter, so dotted capital I and final sigma are done first.
SELECT * REPLACE (
    lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS text
)
FROM feed
