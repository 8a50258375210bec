SELECT DISTINCT id, source, content, created_at_utc, category, keyword, severity
FROM texts JOIN configured_entries ON contains(lower(content), lower(keyword))
