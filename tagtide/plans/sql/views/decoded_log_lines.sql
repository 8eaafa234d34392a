-- The lines of the log files and the messages of the text topic, each cut into nine fields.
SELECT * EXCLUDE (fields) REPLACE (nullif(ip, '') AS ip)
FROM (
    SELECT *, fields IS NOT NULL AS is_valid, fields.*
    FROM (
        SELECT * EXCLUDE (line, found), CASE WHEN found.status <> '' THEN found END AS fields
        FROM (
            SELECT *, regexp_extract(
                line,
                '^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"$',
                ['ip', 'client', 'user', 'date_time', 'request', 'status', 'bytes', 'referer', 'agent']
            ) AS found
            FROM (
                SELECT line_id, line FROM access_log_lines
                UNION ALL BY NAME
                SELECT partition_no, record_offset, message_value AS line FROM messages WHERE topic = 'topic'
            )
        )
    )
)
