SELECT created_at_utc::DATE AS event_date, source, category,
       count(*) FILTER (was_current) AS old_count, count(*) FILTER (is_current) AS new_count
FROM (
    SELECT *, true AS was_current, id NOT IN (SELECT id FROM deliveries) AS is_current FROM texts
    UNION ALL BY NAME
    SELECT *, false AS was_current, true AS is_current FROM last_deliveries
)
JOIN entries ON contains(lower(content), lower(keyword))
GROUP BY 1, 2, 3
HAVING old_count <> new_count
