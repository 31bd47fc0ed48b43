SELECT payment_id, f.account_id, created_utc, ride_utc, city_id, ride_id
FROM $distinct_fines AS f LEFT JOIN $payments_asof_ride USING (payment_id)
