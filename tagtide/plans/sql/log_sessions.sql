WITH moments AS (
    SELECT ip, time_ms, count(*) AS n, count(*) FILTER (status::INT >= 400) AS failed,
           time_ms - lag(time_ms) OVER (PARTITION BY ip ORDER BY time_ms) > 1800000 AS starts
    FROM requests
    WHERE ip IS NOT NULL
    GROUP BY ip, time_ms
)
SELECT ip, min(time_ms) AS first_ms, max(time_ms) AS last_ms,
       sum(n)::BIGINT AS n_requests, sum(failed)::BIGINT AS n_errors
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ip ORDER BY time_ms) AS visit FROM moments)
GROUP BY ip, visit
