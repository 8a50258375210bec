SELECT event_date, source, category, count(*) AS threat_count FROM matches GROUP BY ALL
