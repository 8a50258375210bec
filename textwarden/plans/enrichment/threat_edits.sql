SELECT record_id, id, collected_at, keyword,
       CASE WHEN contains(lower(content), lower(keyword)) THEN 'added' ELSE 'removed' END AS change
FROM (
    SELECT *, lag(content) OVER (
        PARTITION BY id ORDER BY collected_at NULLS FIRST, record_id) AS earlier
    FROM (SELECT * FROM texts UNION ALL BY NAME SELECT * FROM deliveries)
)
JOIN keywords ON contains(lower(content), lower(keyword)) <> contains(lower(earlier), lower(keyword))
