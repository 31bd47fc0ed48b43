SELECT f.payment_id, f.account_id, count(*) AS prior_rides, count(DISTINCT r.city_id) AS prior_cities,
       min(r.created_utc) AS first_ride_utc, max(r.created_utc) AS last_ride_utc
FROM $distinct_fines AS f
JOIN $rides_in_known_cities AS r ON r.account_id = f.account_id AND r.created_utc < f.created_utc
GROUP BY ALL
