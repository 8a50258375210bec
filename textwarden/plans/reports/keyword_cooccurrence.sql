WITH hits AS (SELECT id, keyword, count(*) OVER (PARTITION BY keyword) AS total FROM keyword_hits)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS together,
       a.total AS documents_a, b.total AS documents_b,
       count(*) / (a.total + b.total - count(*)) AS jaccard
FROM hits a JOIN hits b ON a.id = b.id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.total, b.total
