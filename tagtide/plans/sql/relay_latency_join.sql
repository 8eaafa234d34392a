SELECT deliveries.id, received_ms, partition_no, record_offset, record_ms - received_ms AS lag_ms
FROM (SELECT DISTINCT id, received_ms FROM feed) AS deliveries
JOIN payloads ON tweet_id = deliveries.id
WHERE abs(record_ms - received_ms) <= 60000
