-- The tweets with their times in epoch milliseconds, their batch, length and entity hashtags.
SELECT id, text, lang, hashtag_entities,
       epoch_ms(created_at) AS created_ms,
       epoch_ms(received_at) AS received_ms,
       epoch_ms(received_at) // 1000 * 1000 + 1000 AS batch_ms,
       epoch_ms(received_at) // 60000 * 60000 AS minute_ms,
       2 * length(text) - length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '', 'g')) AS text_length,
       coalesce([e.text FOR e IN hashtag_entities IF e.text IS NOT NULL], []) AS tags
FROM tweets
