WITH configured AS (SELECT category, keyword, severity FROM configured_entries),
changes AS (
    SELECT *, 'added' AS change FROM (FROM configured EXCEPT FROM entries)
    UNION ALL
    SELECT *, 'removed' FROM (FROM entries EXCEPT FROM configured)
)
SELECT id, category, keyword, severity, change
FROM texts JOIN changes ON contains(lower(content), lower(keyword))
WHERE EXISTS (FROM revisions)
