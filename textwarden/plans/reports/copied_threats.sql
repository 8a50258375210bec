SELECT sha256(trim(regexp_replace(lower(content), '[^\pL\pN]+', ' ', 'g'))) AS text_digest,
       count(*) AS documents, count(DISTINCT author) AS authors, min(created_at_utc) AS first_seen,
       max(created_at_utc) AS last_seen, min(id) AS example_id
FROM judged_texts
WHERE flagged
GROUP BY text_digest
HAVING count(*) > 1
