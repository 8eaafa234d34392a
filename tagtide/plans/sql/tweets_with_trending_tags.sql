SELECT id, received_ms, arg_min(hashtag, rank) AS hashtag, min(rank) AS rank
FROM token_uses JOIN english_top_ten USING (hashtag)
WHERE lang = 'en' AND window_end_ms = batch_ms - 1000
GROUP BY id, received_ms
