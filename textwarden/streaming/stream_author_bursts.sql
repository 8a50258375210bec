WITH paused AS (
    SELECT source, author, created_at_utc,
           created_at_utc - INTERVAL 30 MINUTES
               > lag(created_at_utc) OVER (PARTITION BY source, author ORDER BY created_at_utc)
               AS after_pause
    FROM judged_texts
    WHERE flagged AND source IS NOT NULL AND author IS NOT NULL AND created_at_utc IS NOT NULL
)
SELECT source, author, min(created_at_utc) AS burst_start, max(created_at_utc) AS burst_end,
       count(*) AS documents
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY source, author ORDER BY created_at_utc) AS burst
    FROM paused
)
GROUP BY source, author, burst
HAVING count(*) >= 2
