SELECT id, coalesce(in_feed, 0) AS n_feed, coalesce(in_topic, 0) AS n_topic,
       CASE WHEN in_topic IS NULL THEN 'feed_only' WHEN in_feed IS NULL THEN 'topic_only' ELSE 'both' END AS status
FROM (SELECT id, count(*) AS in_feed FROM tweets GROUP BY id)
FULL JOIN (
    SELECT tweet_id AS id, count(*) AS in_topic FROM payloads WHERE tweet_id IS NOT NULL GROUP BY tweet_id
) USING (id)
