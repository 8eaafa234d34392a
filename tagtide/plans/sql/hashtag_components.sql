WITH RECURSIVE labels(hashtag, circle) USING KEY (hashtag) AS (
    SELECT DISTINCT hashtag, hashtag FROM tag_members
    UNION ALL
    SELECT other, min(changed.circle)
    FROM labels AS changed
    JOIN tag_links ON tag_links.hashtag = changed.hashtag AND n_shared >= 2
    JOIN recurring.labels AS known ON known.hashtag = other
    WHERE changed.circle < known.circle
    GROUP BY other
)
SELECT hashtag, circle, count(*) OVER (PARTITION BY circle) AS circle_size FROM labels
