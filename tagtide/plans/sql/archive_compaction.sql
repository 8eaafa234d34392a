SELECT minute_ms, count(DISTINCT batch_ms) AS n_batches, count(*) AS n_lines,
       sum(strlen(line))::BIGINT AS n_bytes
FROM archived_lines
GROUP BY minute_ms
