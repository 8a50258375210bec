SELECT source, count(DISTINCT id) AS documents,
       count(DISTINCT id) FILTER (keyword IS NOT NULL) AS flagged_documents,
       count(keyword) AS match_rows
FROM texts LEFT JOIN entries ON contains(lower(content), lower(keyword))
GROUP BY source
