WITH fares AS (
    SELECT * FROM $typed_payments WHERE payment_type = 'ride'
), billed AS (
    SELECT ride_id, r.local_day, r.vendor_code, r.created_utc, coalesce(price, 0) AS price,
           count(payment_id) AS fares, coalesce(sum(debit), 0) AS charged
    FROM $known_rides AS r LEFT JOIN fares USING (ride_id)
    GROUP BY ALL
), issues AS (
    SELECT ride_id, NULL::BIGINT AS payment_id, local_day, vendor_code,
           CASE WHEN fares = 0 THEN 'unbilled' WHEN charged > price THEN 'overcharged' ELSE 'undercharged' END AS issue,
           fares, price, charged
    FROM billed
    WHERE charged <> price AND (fares > 0 OR created_utc >= (SELECT min(created_utc) FROM payments))
    UNION ALL
    SELECT ride_id, payment_id, local_day, vendor_code, 'no_ride', 1, 0, debit
    FROM fares ANTI JOIN $known_rides USING (ride_id)
)
SELECT * REPLACE (price::DECIMAL(28, 2) AS price, charged::DECIMAL(28, 2) AS charged),
       (charged - price)::DECIMAL(28, 2) AS difference
FROM issues
