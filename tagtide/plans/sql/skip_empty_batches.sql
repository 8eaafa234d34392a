SELECT batch_ms, count(*) AS n FROM feed GROUP BY batch_ms
