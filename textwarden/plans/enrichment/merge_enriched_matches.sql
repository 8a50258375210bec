SELECT id, source, content, created_at_utc, category, keyword, severity
FROM (SELECT * FROM texts UNION ALL BY NAME SELECT * FROM deliveries)
JOIN entries ON contains(lower(content), lower(keyword))
QUALIFY row_number() OVER (
    PARTITION BY id, category, keyword, severity
    ORDER BY collected_at DESC NULLS LAST, record_id DESC) = 1
