SELECT DISTINCT local_day AS start_day, local_day + 1 AS end_day,
       local_day - INTERVAL 3 HOUR AS start_utc, local_day + INTERVAL 21 HOUR AS end_utc
FROM $distinct_payments
