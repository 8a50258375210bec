SELECT window_start, window_start + INTERVAL 6 HOURS AS window_end, category,
       count(DISTINCT id) AS documents,
       count(DISTINCT id) FILTER (severity = 'critical') AS critical_documents
FROM (
    SELECT *, date_trunc('hour', created_at_utc) - to_hours(unnest(range(6))) AS window_start
    FROM matches WHERE severity IN ('high', 'critical') AND created_at_utc IS NOT NULL
)
GROUP BY window_start, category
