SELECT grouping(source, category, severity)::INT AS level, source, category, severity,
       count(*) AS matches, count(DISTINCT id) AS documents, count(DISTINCT author) AS authors
FROM matches
GROUP BY CUBE (source, category, severity)
HAVING count(*) > 0
