SELECT id, text, lang, created_ms, 'feed' AS origin FROM first_deliveries
UNION ALL
SELECT id, text, NULL, timestamp_ms, 'csv'
FROM decoded_csv_lines
WHERE is_valid AND id NOT IN (SELECT id FROM tweets)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
