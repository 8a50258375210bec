WITH runs AS (
    SELECT run_date, max(revision) AS revision
    FROM (SELECT DISTINCT collected_at::DATE AS run_date FROM landed)
    LEFT JOIN revisions ON saved_at::DATE <= run_date
    GROUP BY run_date
),
versions AS (
    SELECT * FROM texts
    UNION ALL BY NAME
    SELECT deliveries.*, revision FROM deliveries JOIN runs ON run_date = collected_at::DATE
),
after_runs AS (
    SELECT run_date, versions.*
    FROM runs JOIN versions ON collected_at IS NULL OR collected_at::DATE <= run_date
    QUALIFY row_number() OVER (
        PARTITION BY run_date, id ORDER BY collected_at DESC NULLS LAST, record_id DESC) = 1
),
lexicons AS (
    SELECT * FROM entries
    UNION ALL BY NAME
    SELECT DISTINCT revision, category, keyword, severity FROM revision_entries
)
SELECT run_date, created_at_utc::DATE AS event_date, source, category, count(*) AS threat_count
FROM after_runs
JOIN lexicons ON after_runs.revision IS NOT DISTINCT FROM lexicons.revision
WHERE contains(lower(content), lower(keyword))
GROUP BY ALL
