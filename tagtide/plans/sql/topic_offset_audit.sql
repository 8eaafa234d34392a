WITH ordered AS (
    SELECT *,
           record_offset - lag(record_offset) OVER log - 1 AS skipped,
           record_time < lag(record_time) OVER log AS backwards,
           row_number() OVER (PARTITION BY topic, partition_no, record_key, record_value, record_time) > 1 AS resent
    FROM topic_records
    WINDOW log AS (PARTITION BY topic, partition_no ORDER BY record_offset)
)
SELECT topic, partition_no, count(*) AS n_records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       max(record_offset) - min(record_offset) + 1 - count(*) AS n_missing,
       count(*) FILTER (skipped > 0) AS n_gaps, count(*) FILTER (backwards) AS n_backwards,
       count(*) FILTER (resent) AS n_resent
FROM ordered
GROUP BY topic, partition_no
