SELECT id, source, content, created_at_utc, category, keyword, severity, record_id
FROM last_deliveries LEFT JOIN entries ON contains(lower(content), lower(keyword))
