SELECT id, text FROM cleaned_feed
