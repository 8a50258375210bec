WITH counted AS (
    SELECT word, count(*) FILTER (flagged) AS flagged_documents,
           count(*) FILTER (NOT flagged) AS benign_documents
    FROM (
        SELECT DISTINCT id, flagged, unnest(regexp_extract_all(lower(content), '[\pL\pN]+')) AS word
        FROM judged_texts
    )
    GROUP BY word
),
scored AS (
    SELECT *, (flagged_documents + 1) / (benign_documents + 1) AS score FROM counted
    WHERE flagged_documents >= 5 AND NOT EXISTS (
        FROM keywords
        WHERE contains(word, lower(keyword))
           OR list_contains(regexp_extract_all(lower(keyword), '[\pL\pN]+'), word))
)
SELECT row_number() OVER (ORDER BY score DESC, word)::INT AS place, * FROM scored
QUALIFY place <= 100
