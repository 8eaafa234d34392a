SELECT hashtag AS hashtag_a, other AS hashtag_b, n_shared AS n_tweets FROM tag_links WHERE hashtag < other
