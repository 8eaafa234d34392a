SELECT id, text FROM tweets WHERE lang = 'en'
