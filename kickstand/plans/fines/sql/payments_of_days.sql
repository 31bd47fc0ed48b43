SELECT * FROM payments WHERE strftime(created_utc + INTERVAL 3 HOUR, '%Y-%m') = '2024-10'
