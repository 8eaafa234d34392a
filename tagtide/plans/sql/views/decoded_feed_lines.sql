SELECT line_id, json, doc IS NOT NULL AS is_tweet,
       (doc ->> 'id')::BIGINT AS id, doc ->> 'text' AS text, doc ->> 'lang' AS lang,
       epoch_ms(strptime(doc ->> 'created_at', '%Y-%m-%dT%H:%M:%SZ')) AS created_ms,
       [tag FOR tag IN (doc ->> '$.hashtag_entities[*].text') IF tag IS NOT NULL] AS hashtags
FROM (
    SELECT *, CASE
        WHEN json_type(json, '$.id') IN ('BIGINT', 'UBIGINT')
         AND try_cast(json ->> 'id' AS BIGINT) IS NOT NULL
         AND regexp_full_match(json ->> 'created_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
         AND try_strptime(json ->> 'created_at', '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
         AND coalesce(json_type(json, '$.hashtag_entities'), 'NULL') IN ('ARRAY', 'NULL')
         AND [kind FOR kind IN json_type(json, '$.hashtag_entities[*]') IF kind <> 'OBJECT'] = []
        THEN json END AS doc
    FROM (SELECT line_id, try_cast(line AS JSON) AS json FROM feed_lines)
)
