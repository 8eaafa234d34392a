SELECT hour_ms, status, count(*) AS n_requests, coalesce(sum(n_bytes), 0)::BIGINT AS n_bytes,
       count(DISTINCT ip) AS n_addresses
FROM (SELECT *, time_ms // 3600000 * 3600000 AS hour_ms FROM requests)
GROUP BY ROLLUP (hour_ms, status)
