SELECT r.city_id, CAST(date_trunc('week', r.local_day) AS DATE) AS week_start, r.city,
       count(DISTINCT r.ride_id) AS rides, count(DISTINCT c.ride_id) AS fined_rides, count(c.debit) AS charges,
       coalesce(sum(c.debit), 0)::DECIMAL(28, 2) AS fine,
       count(DISTINCT c.ride_id) / count(DISTINCT r.ride_id) AS fined_share
FROM $rides_in_known_cities AS r
LEFT JOIN (SELECT ride_id, debit FROM $charged_fines JOIN $payments_asof_ride USING (payment_id)) AS c
    ON c.ride_id = r.ride_id
GROUP BY ALL
