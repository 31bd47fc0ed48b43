SELECT * FROM rides WHERE created_utc + INTERVAL 3 HOUR < DATE '2024-11-01'
