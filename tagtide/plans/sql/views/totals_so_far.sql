SELECT *,
       (sum(n_tweets) OVER so_far)::BIGINT AS total_tweets,
       (sum(n_chars) OVER so_far)::BIGINT AS total_chars,
       max(longest) OVER so_far AS longest_so_far
FROM second_totals
WINDOW so_far AS (ORDER BY batch_ms)
