SELECT id, source, content, created_at_utc, category, keyword, severity
FROM texts LEFT JOIN entries ON contains(lower(content), lower(keyword))
