SELECT CASE WHEN id IN (SELECT id FROM texts) THEN 'update' ELSE 'insert' END AS change, *
FROM (SELECT * EXCLUDE (record_id, collected_at) FROM last_deliveries EXCEPT SELECT * FROM texts)
