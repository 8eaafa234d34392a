-- Keys and values as text. The pattern takes one character, or one malformed part of one.
SELECT *, epoch_ms(record_time) AS record_ms, texts[1] AS message_key, texts[2] AS message_value
FROM (
    SELECT *, [
        coalesce(try(decode(bytes)), array_to_string([
            coalesce(try(decode(unhex(unit))), chr(65533))
            FOR unit IN regexp_extract_all(
                hex(bytes),
                '(?:C[2-9A-F]|D.)(?:[89AB].)?|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'
            )
        ], ''))
        FOR bytes IN [record_key, record_value]
    ] AS texts
    FROM topic_records
)
