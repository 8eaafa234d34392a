WITH loads AS (
    SELECT *, epoch_ms(record_time) // 60000 * 60000 AS minute_ms,
           count(*) OVER (PARTITION BY topic, minute_ms, partition_no) AS in_partition
    FROM topic_records
)
SELECT topic, minute_ms, count(*) AS n_records,
       sum(coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0))::BIGINT AS n_bytes,
       count(DISTINCT record_key) AS n_keys,
       first(partition_no ORDER BY in_partition DESC, partition_no) AS busiest_partition,
       max(in_partition) / count(*) AS busiest_share
FROM loads
GROUP BY topic, minute_ms
