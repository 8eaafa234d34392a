SELECT batch_ms, n_tweets, total_tweets, count(*) AS n_lines
FROM totals_so_far JOIN archived_lines USING (batch_ms)
WHERE total_tweets - n_tweets <= 1000
GROUP BY ALL
