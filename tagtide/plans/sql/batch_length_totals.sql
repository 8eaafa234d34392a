SELECT batch_ms, n_tweets, n_chars, longest, longest_so_far FROM totals_so_far
