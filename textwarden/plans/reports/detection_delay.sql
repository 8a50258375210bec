WITH firsts AS (
    SELECT source, (epoch_us(collected_at) - epoch_us(created_at_utc)) / 1e6 AS seconds
    FROM deliveries
    WHERE EXISTS (FROM keywords WHERE contains(lower(content), lower(keyword)))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at, record_id) = 1
)
SELECT source, count(*) AS documents,
       list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS median_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_seconds,
       max(seconds) AS max_seconds
FROM firsts
WHERE seconds IS NOT NULL
GROUP BY source
