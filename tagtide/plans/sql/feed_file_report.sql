WITH kinds AS (
    SELECT file_name, json, CASE
        WHEN is_tweet THEN 'tweet'
        WHEN json_type(json, '$.delete.id') IN ('BIGINT', 'UBIGINT') THEN 'deletion'
        WHEN json_type(json, '$.limit.missed') IN ('BIGINT', 'UBIGINT') THEN 'limit'
        WHEN trim(line, ' ') = '' THEN 'blank'
        ELSE 'damaged' END AS kind
    FROM decoded_feed_lines JOIN feed_lines USING (line_id)
)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (kind = 'tweet') AS n_tweets,
       count(*) FILTER (kind = 'deletion') AS n_deletions,
       count(*) FILTER (kind = 'limit') AS n_limit_notices,
       count(*) FILTER (kind = 'blank') AS n_keep_alives,
       sum(CASE WHEN kind = 'limit' THEN (json ->> '$.limit.missed')::BIGINT ELSE 0 END)::BIGINT AS n_missed,
       count(*) FILTER (kind = 'damaged') AS n_damaged
FROM kinds
GROUP BY file_name
