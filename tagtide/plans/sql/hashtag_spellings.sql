WITH spelled AS (
    SELECT lower(regexp_replace(replace(hashtag, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS folded,
           hashtag, count(*) AS uses
    FROM entity_uses
    GROUP BY hashtag
)
SELECT folded, sum(uses)::BIGINT AS n, count(*) AS n_spellings,
       first(hashtag ORDER BY uses DESC, hashtag) AS spelling, max(uses) AS spelling_n
FROM spelled
GROUP BY folded
