SELECT source, tag, count(*) AS documents, count(*) FILTER (flagged) AS flagged_documents,
       avg(flagged::INT) AS threat_rate, avg(flagged::INT) / nullif(max(overall), 0) AS lift
FROM (
    SELECT DISTINCT id, source, flagged, overall, lower(unnest(tags)) AS tag
    FROM (SELECT *, avg(flagged::INT) OVER (PARTITION BY source) AS overall FROM judged_texts)
)
WHERE tag <> ''
GROUP BY source, tag
