WITH broken AS (
    SELECT partition_no, record_offset, regexp_extract(
        message_value,
        '(?s)^\{"id":(\d{1,18}),"hashtags":\[((?:"[^"\\]*"(?:,"[^"\\]*")*)?)\],"text":"(.*)","timestamp":(\d{1,18})\}$',
        ['id', 'tags', 'body', 'ms']
    ) AS found
    FROM messages
    WHERE topic = 'twitter' AND NOT coalesce(json_valid(message_value), false)
)
SELECT partition_no, record_offset, coalesce(found.id <> '', false) AS repaired,
       try_cast(found.id AS BIGINT) AS id,
       CASE WHEN found.id <> '' THEN regexp_extract_all(found.tags, '"([^"]*)"', 1) END AS hashtags,
       CASE WHEN found.id <> '' THEN replace(found.body, '\"', '"') END AS text,
       try_cast(found.ms AS BIGINT) AS timestamp_ms
FROM broken
