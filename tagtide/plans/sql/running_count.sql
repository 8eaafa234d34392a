SELECT batch_ms, total_tweets FROM totals_so_far
