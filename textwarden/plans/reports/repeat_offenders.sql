SELECT id, source, author, created_at_utc,
       count(*) OVER (PARTITION BY source, author ORDER BY created_at_utc
                      RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND CURRENT ROW) AS flagged_in_week
FROM judged_texts
WHERE flagged AND source IS NOT NULL AND author IS NOT NULL AND created_at_utc IS NOT NULL
QUALIFY flagged_in_week >= 3
