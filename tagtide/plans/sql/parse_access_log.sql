SELECT * EXCLUDE (partition_no, record_offset) FROM decoded_log_lines WHERE line_id IS NOT NULL
