SELECT id, source, content, created_at_utc, category, keyword, severity
FROM matches
WHERE created_at_utc >= TIMESTAMP '2025-03-01' - INTERVAL 7 DAYS
QUALIFY row_number() OVER (
    PARTITION BY category
    ORDER BY created_at_utc DESC, id DESC, keyword DESC, severity DESC NULLS LAST) = 1
