WITH dated AS (
    SELECT id, make_timestamp(epoch_us(collected_at))::DATE AS run_date,
           id IS NOT NULL AND content IS NOT NULL AS complete
    FROM raw_records
),
first_runs AS (
    SELECT id, min(run_date) AS first_run FROM dated ANTI JOIN texts USING (id)
    WHERE complete GROUP BY id
),
runs AS (
    SELECT run_date, count(*) AS rows_read, count(*) FILTER (NOT complete) AS incomplete,
           count(DISTINCT id) FILTER (complete) AS ready,
           count(DISTINCT id) FILTER (run_date = first_run) AS inserted
    FROM dated LEFT JOIN first_runs USING (id) GROUP BY run_date
)
SELECT run_date, rows_read, incomplete, rows_read - incomplete - ready AS duplicates, ready,
       inserted, ready - inserted AS updated,
       (SELECT count(*) FROM texts) + sum(inserted) OVER (ORDER BY run_date)::BIGINT AS table_rows
FROM runs
