SELECT city_id, ride_id, account_id, created_utc, city FROM rides JOIN locations USING (city_id)
