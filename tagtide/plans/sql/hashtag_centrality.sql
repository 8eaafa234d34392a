WITH RECURSIVE nodes AS (
    SELECT hashtag, count(*) AS n_neighbours, sum(n_shared) AS strength, count(*) OVER () AS n_nodes
    FROM tag_links
    GROUP BY hashtag
), scores(step, hashtag, score) AS (
    SELECT 0, hashtag, 1 / n_nodes FROM nodes
    UNION ALL
    SELECT step + 1, other, 0.15 / n_nodes + 0.85 * sum(score * n_shared / strength)
    FROM scores JOIN tag_links USING (hashtag) JOIN nodes USING (hashtag)
    WHERE step < 20
    GROUP BY step, other, n_nodes
)
SELECT hashtag, n_neighbours, score FROM scores JOIN nodes USING (hashtag) WHERE step = 20
