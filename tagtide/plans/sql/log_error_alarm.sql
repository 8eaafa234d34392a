SELECT (time_ms // 60000 + 1 + step) * 60000 AS window_end_ms, count(*) AS n_requests,
       count(*) FILTER (status::INT BETWEEN 500 AND 599) AS n_errors,
       n_errors >= 2 AND 4 * n_errors > n_requests AS alarm
FROM requests, range(5) AS steps(step)
GROUP BY window_end_ms
