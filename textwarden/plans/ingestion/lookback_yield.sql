SELECT source, lookback_days, count(*) FILTER (age <= lookback_days) AS kept,
       count(*) FILTER (age > lookback_days) AS dropped,
       count(DISTINCT id) FILTER (age <= lookback_days) AS documents
FROM (
    SELECT source, id, collected_at::DATE - created_at_utc::DATE AS age,
           unnest([0, 1, 2, 3, 4, 5, 6, 7]) AS lookback_days
    FROM deliveries WHERE created_at_utc IS NOT NULL
)
GROUP BY source, lookback_days
