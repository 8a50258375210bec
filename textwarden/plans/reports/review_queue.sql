SELECT event_date,
       row_number() OVER (
           PARTITION BY event_date ORDER BY top_severity DESC, len(keywords) DESC, id)::INT AS place,
       id, source, title, top_severity, keywords
FROM (
    SELECT event_date, id, source, title, list_sort(list(DISTINCT keyword)) AS keywords,
           max(CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3
                             WHEN 'critical' THEN 4 ELSE 0 END) AS top_severity
    FROM matches WHERE event_date IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 20
