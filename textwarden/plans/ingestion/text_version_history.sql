WITH marked AS (
    SELECT *, (title IS DISTINCT FROM lag(title) OVER history
               OR content IS DISTINCT FROM lag(content) OVER history)::INT AS starts
    FROM deliveries WINDOW history AS (PARTITION BY id ORDER BY collected_at, record_id)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY collected_at, record_id)::INT AS version
    FROM marked
)
SELECT id, version, title, content, min(collected_at) AS valid_from,
       lead(min(collected_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       count(*) AS deliveries
FROM numbered
GROUP BY id, version, title, content
