SELECT * FROM (SELECT *, unnest(hashtags) AS hashtag FROM payloads) WHERE hashtag IS NOT NULL
