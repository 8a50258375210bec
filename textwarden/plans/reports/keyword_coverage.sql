SELECT keyword, count(id) AS documents, count(*) FILTER (held = 1) AS sole_documents,
       count(DISTINCT source) AS sources, max(created_at_utc) AS last_seen
FROM keywords
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY id) AS held FROM keyword_hits) USING (keyword)
GROUP BY keyword
