SELECT line_id, piece FROM book_words
