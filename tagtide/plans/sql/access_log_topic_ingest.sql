SELECT * EXCLUDE (line_id) FROM decoded_log_lines WHERE line_id IS NULL
