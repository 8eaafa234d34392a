WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, text, tags FROM feed),
found AS (
    SELECT row_no, true AS in_text,
           unnest([substr(p, 2) FOR p IN string_split(text, ' ') IF starts_with(p, '#')]) AS hashtag
    FROM numbered
    UNION ALL
    SELECT row_no, false, unnest(tags) FROM numbered
), per_row AS (
    SELECT hashtag, count(*) FILTER (in_text) AS tokens, count(*) FILTER (NOT in_text) AS entities
    FROM found
    GROUP BY row_no, hashtag
)
SELECT hashtag, sum(tokens)::BIGINT AS n_token, sum(entities)::BIGINT AS n_entity,
       sum(least(tokens, entities))::BIGINT AS n_matched
FROM per_row
GROUP BY hashtag
