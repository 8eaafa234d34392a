SELECT batch_ms, total_tweets, total_chars, total_chars // total_tweets AS avg_length
FROM totals_so_far
