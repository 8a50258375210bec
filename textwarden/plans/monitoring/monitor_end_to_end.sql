SELECT created_at_utc::DATE AS event_date, source, category, count(*) AS threat_count
FROM (
    SELECT * FROM texts ANTI JOIN file_documents USING (id)
    UNION ALL BY NAME
    SELECT * FROM file_documents
)
JOIN (SELECT DISTINCT category, keyword, severity FROM configured_entries)
  ON contains(lower(content), lower(keyword))
GROUP BY ALL
