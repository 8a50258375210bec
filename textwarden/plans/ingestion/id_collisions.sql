SELECT id, count(DISTINCT article_url) AS url_count, count(*) AS record_count,
       count(DISTINCT author) AS author_count, min(article_url) AS example_url,
       bool_or(is_stored) AS "stored"
FROM (
    SELECT id, article_url, author, false AS is_stored FROM landed
    UNION ALL
    SELECT id, article_url, author, true FROM texts
)
WHERE id IS NOT NULL AND article_url IS NOT NULL
GROUP BY id
HAVING count(DISTINCT article_url) > 1
