WITH verdicts AS (
    SELECT id, last(is_threat ORDER BY reviewed_at, review_id) AS is_threat
    FROM review_labels SEMI JOIN texts USING (id)
    WHERE review_labels.is_threat IS NOT NULL GROUP BY id
)
SELECT *, confirmed / nullif(reviewed, 0) AS keyword_precision,
       confirmed / (SELECT nullif(count(*), 0) FROM verdicts WHERE is_threat) AS keyword_recall
FROM (
    SELECT keyword, count(is_threat) AS reviewed, count(*) FILTER (is_threat) AS confirmed
    FROM keywords LEFT JOIN keyword_hits USING (keyword) LEFT JOIN verdicts USING (id)
    GROUP BY keyword
)
