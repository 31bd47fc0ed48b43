WITH best_of_instant AS (
    SELECT * FROM $rides_in_known_cities
    QUALIFY row_number() OVER (PARTITION BY account_id, created_utc ORDER BY city_id DESC, ride_id DESC) = 1
)
SELECT DISTINCT p.payment_id, p.account_id, r.ride_id, r.created_utc AS ride_utc, r.city_id, r.city
FROM payments AS p ASOF JOIN best_of_instant AS r ON p.account_id = r.account_id AND p.created_utc > r.created_utc
