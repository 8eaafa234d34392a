SELECT id::VARCHAR AS id, tags AS hashtags, text, created_ms AS timestamp_ms
FROM cleaned_feed
WHERE lang = 'en' AND text IS NOT NULL AND len(hashtag_entities) > 0
