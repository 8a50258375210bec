WITH dated AS (
    SELECT *, (SELECT max(revision) FROM revisions WHERE saved_at <= collected_at) AS in_force
    FROM deliveries
)
SELECT DISTINCT record_id, id, revision, category, keyword, severity
FROM dated
JOIN (SELECT * FROM revision_entries UNION ALL BY NAME SELECT * FROM entries)
  ON revision IS NOT DISTINCT FROM in_force AND contains(lower(content), lower(keyword))
