SELECT created_at_utc::DATE AS event_date, source, count(category) AS threat_count,
       count(*) AS total_events,
       ((2000 * count(category) + count(*)) // (2 * count(*))) / 1000 AS threat_ratio
FROM texts LEFT JOIN entries ON contains(lower(content), lower(keyword))
GROUP BY ALL
