SELECT id, tags AS hashtags FROM feed
