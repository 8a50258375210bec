WITH weeks AS (
    SELECT date_trunc('week', created_at_utc)::DATE AS week_start, keyword, count(*) AS documents
    FROM keyword_hits WHERE created_at_utc IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT weeks.*, coalesce(earlier.documents, 0) AS previous_documents
    FROM weeks LEFT JOIN weeks earlier
      ON earlier.keyword = weeks.keyword AND earlier.week_start = weeks.week_start - 7
)
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY previous_documents - documents, keyword)::INT AS place,
       keyword, documents, previous_documents
FROM compared
WHERE documents > previous_documents
QUALIFY place <= 10
