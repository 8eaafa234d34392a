SELECT * FROM (SELECT *, unnest(string_split(text, ' ')) AS hashtag FROM feed)
WHERE starts_with(hashtag, '#')
