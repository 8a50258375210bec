SELECT id, source, content, created_at_utc, category, keyword, severity FROM matches
