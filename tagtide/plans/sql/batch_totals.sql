SELECT batch_ms, n_tweets, n_chars FROM second_totals
