SELECT * EXCLUDE (record_id, collected_at), collected_at::DATE AS run_date
FROM (
    SELECT * FROM texts
    UNION ALL BY NAME
    SELECT * FROM deliveries WHERE collected_at::DATE <= DATE '2025-03-07'
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY collected_at DESC NULLS LAST, record_id DESC) = 1
