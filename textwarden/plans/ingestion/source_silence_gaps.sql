SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM (
    SELECT source, lag(created_at_utc) OVER (PARTITION BY source ORDER BY created_at_utc) AS gap_start,
           created_at_utc AS gap_end
    FROM texts WHERE source IS NOT NULL AND created_at_utc IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 24 HOURS
