SELECT * FROM english_windows
