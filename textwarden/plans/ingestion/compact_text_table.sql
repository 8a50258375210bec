WITH versions AS (SELECT * FROM texts UNION ALL BY NAME SELECT * FROM deliveries),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY id) - 1 AS earlier FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY collected_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT created_at_utc::DATE AS event_date, count(*) AS documents,
       sum(length(content))::BIGINT AS content_chars, sum(earlier)::BIGINT AS superseded
FROM kept
GROUP BY ALL
