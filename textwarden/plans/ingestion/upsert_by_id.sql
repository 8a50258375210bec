SELECT * FROM texts ANTI JOIN last_deliveries USING (id)
UNION ALL
SELECT * EXCLUDE (record_id, collected_at) FROM last_deliveries
