SELECT make_timestamp(epoch_us(collected_at))::DATE AS ingest_date,
       * EXCLUDE (record_id, collected_at)
FROM raw_records
