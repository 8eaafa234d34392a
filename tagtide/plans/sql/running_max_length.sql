SELECT batch_ms, longest_so_far FROM totals_so_far
