SELECT ip, status,
       epoch_ms(try_strptime(date_time, '[%d/%b/%Y:%H:%M:%S %z]')) AS time_ms,
       nullif(split_part(split_part(request, ' ', 2), '?', 1), '') AS path,
       CASE WHEN regexp_full_match(bytes, '[0-9]{1,15}') THEN bytes::BIGINT ELSE 0 END AS n_bytes
FROM decoded_log_lines
WHERE line_id IS NOT NULL
  AND regexp_full_match(date_time, '\[\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\]')
  AND try_strptime(date_time, '[%d/%b/%Y:%H:%M:%S %z]') IS NOT NULL
