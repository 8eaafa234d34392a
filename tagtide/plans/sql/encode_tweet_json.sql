SELECT id AS message_id,
       to_json({'id': id, 'hashtags': tags, 'text': text, 'timestamp': created_ms})::VARCHAR AS message_value
FROM cleaned_feed
WHERE text IS NOT NULL
