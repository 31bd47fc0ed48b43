WITH lasting AS (SELECT * FROM $known_rides WHERE ended_utc > created_utc)
SELECT r.ride_id, r.vehicle_id, r.created_utc, o.ride_id AS other_ride_id,
       date_sub('second', r.created_utc, least(r.ended_utc, o.ended_utc)) AS overlap_seconds
FROM lasting AS r JOIN lasting AS o
    ON o.vehicle_id = r.vehicle_id AND o.ended_utc > r.created_utc
    AND (o.created_utc, o.ride_id) < (r.created_utc, r.ride_id)
QUALIFY row_number() OVER (PARTITION BY r.ride_id ORDER BY o.ended_utc DESC, o.ride_id DESC) = 1
