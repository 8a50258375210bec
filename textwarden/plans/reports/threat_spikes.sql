WITH days AS (
    SELECT category, event_date, count(DISTINCT id) AS documents
    FROM matches WHERE event_date IS NOT NULL GROUP BY ALL
)
SELECT category, event_date, documents, week_before / 7 AS baseline,
       documents >= 5 AND 7 * documents > 3 * week_before AS is_spike
FROM (
    SELECT *, (SELECT coalesce(sum(earlier.documents), 0) FROM days earlier
               WHERE earlier.category = days.category
                 AND days.event_date - earlier.event_date BETWEEN 1 AND 7) AS week_before
    FROM days
)
