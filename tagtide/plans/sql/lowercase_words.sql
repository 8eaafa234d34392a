SELECT line_id, word FROM book_words
