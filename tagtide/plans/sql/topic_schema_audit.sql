WITH records AS (
    SELECT partition_no, record_offset, record_ms, CASE WHEN json_type(json) = 'OBJECT' THEN json END AS doc
    FROM (SELECT *, try_cast(message_value AS JSON) AS json FROM messages WHERE topic = 'twitter')
), sent AS (
    SELECT record_ms, member.key AS field,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT') AND try_cast(member.value AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string'
                ELSE lower(member.type) END AS kind
    FROM records, json_each(doc) AS member
    QUALIFY row_number() OVER (PARTITION BY partition_no, record_offset, member.key ORDER BY member.id DESC) = 1
), findings AS (
    SELECT * FROM sent
    UNION ALL
    SELECT record_ms, field, 'absent'
    FROM records, unnest(['id', 'hashtags', 'text', 'timestamp']) AS known(field)
    WHERE NOT list_contains(json_keys(doc), field)
    UNION ALL
    SELECT record_ms, NULL, 'unreadable' FROM records WHERE doc IS NULL
)
SELECT field, kind, count(*) AS n_records, min(record_ms) AS first_ms, max(record_ms) AS last_ms
FROM findings
GROUP BY ALL
