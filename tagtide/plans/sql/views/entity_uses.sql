SELECT *, unnest(tags) AS hashtag FROM feed
