SELECT payment_id, created_utc, strftime(created_utc + INTERVAL 3 HOUR, '%Y-%m-%d') AS local_date FROM payments
