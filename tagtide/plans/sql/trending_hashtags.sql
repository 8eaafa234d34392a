SELECT * FROM english_top_ten
