SELECT tweet_id AS id, hashtags, text, timestamp_ms, record_ms AS updated_ms
FROM payloads
WHERE tweet_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tweet_id ORDER BY record_ms DESC, partition_no DESC, record_offset DESC
) = 1
