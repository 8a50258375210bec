SELECT created_at_utc::DATE AS event_date, source, count(*) FILTER (flagged) AS flagged_documents,
       count(*) FILTER (NOT flagged) AS benign_documents,
       ((2000 * count(*) FILTER (flagged) + count(*)) // (2 * count(*))) / 1000 AS threat_ratio
FROM judged_texts
GROUP BY ALL
