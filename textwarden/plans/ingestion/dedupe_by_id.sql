SELECT * FROM last_deliveries
