SELECT id, text, lang, created_ms
FROM decoded_feed_lines
WHERE is_tweet AND id::VARCHAR NOT IN (
    SELECT json ->> '$.delete.id'
    FROM decoded_feed_lines
    WHERE NOT is_tweet AND json_type(json, '$.delete.id') IN ('BIGINT', 'UBIGINT')
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
