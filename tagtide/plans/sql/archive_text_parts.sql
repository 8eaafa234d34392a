WITH sizes AS (SELECT batch_ms, sum(strlen(text) + 1)::BIGINT AS n_bytes FROM feed GROUP BY batch_ms)
SELECT batch_ms, count(*) AS n_lines, n_bytes
FROM archived_lines JOIN sizes USING (batch_ms)
GROUP BY ALL
