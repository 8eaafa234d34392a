SELECT * REPLACE (
    regexp_replace(regexp_replace(text, '[\x00-\x20]*\n[\x00-\x20]*', '', 'g'), '[\x00-\x1F]', '', 'g') AS text
)
FROM feed
