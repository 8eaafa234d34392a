SELECT * FROM decoded_csv_lines
