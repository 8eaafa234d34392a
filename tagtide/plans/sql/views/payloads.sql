SELECT partition_no, record_offset, record_ms, doc IS NOT NULL AS is_valid,
       doc ->> 'id' AS id,
       CASE WHEN json_type(doc, '$.hashtags') = 'ARRAY' THEN doc ->> '$.hashtags[*]' END AS hashtags,
       doc ->> 'text' AS text,
       (doc ->> 'timestamp')::BIGINT AS timestamp_ms,
       CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') OR regexp_full_match(doc ->> 'id', '[0-9]+')
            THEN try_cast(doc ->> 'id' AS BIGINT) END AS tweet_id
FROM (
    SELECT *, CASE
        WHEN json_type(json) = 'OBJECT'
         AND coalesce(json_type(json, '$.hashtags'), 'NULL') IN ('ARRAY', 'NULL')
         AND (json ->> 'timestamp' IS NULL
              OR json_type(json, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                 AND try_cast(json ->> 'timestamp' AS BIGINT) IS NOT NULL)
        THEN json END AS doc
    FROM (SELECT *, try_cast(message_value AS JSON) AS json FROM messages WHERE topic = 'twitter')
)
