-- Any record that holds the keyword may raise the alert; within one batch it is the least.
SELECT id, keyword, min(record_id) AS record_id
FROM (
    SELECT id, keyword, record_id
    FROM deliveries JOIN entries ON severity = 'critical' AND contains(lower(content), lower(keyword))
)
ANTI JOIN keyword_hits USING (id, keyword)
GROUP BY ALL
