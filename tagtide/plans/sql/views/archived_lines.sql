SELECT batch_ms, minute_ms,
       unnest(regexp_split_to_array(text || chr(10), '\r\n|\r|\n')[:-2]) AS line
FROM feed
WHERE text IS NOT NULL
