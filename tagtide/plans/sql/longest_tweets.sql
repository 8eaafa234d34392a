SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY text_length DESC, id)::INT AS rank,
       id, text_length, text
FROM first_deliveries
WHERE text IS NOT NULL AND lang IS NOT NULL
QUALIFY rank <= 10
