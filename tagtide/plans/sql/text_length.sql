SELECT id, text_length FROM feed WHERE text IS NOT NULL
