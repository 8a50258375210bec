WITH profiles AS (
    SELECT source, author, count(*) AS documents, count(*) FILTER (flagged) AS flagged_documents,
           min(created_at_utc) FILTER (flagged) AS first_flagged_at,
           max(created_at_utc) FILTER (flagged) AS last_flagged_at
    FROM judged_texts GROUP BY ALL
),
leading_categories AS (
    SELECT source, author, category FROM matches GROUP BY source, author, category
    QUALIFY row_number() OVER (
        PARTITION BY source, author ORDER BY count(DISTINCT id) DESC, category) = 1
)
SELECT p.source, p.author, documents, flagged_documents,
       flagged_documents / documents AS flagged_share, category AS top_category,
       first_flagged_at, last_flagged_at
FROM profiles p JOIN leading_categories c
  ON p.source IS NOT DISTINCT FROM c.source AND p.author = c.author
