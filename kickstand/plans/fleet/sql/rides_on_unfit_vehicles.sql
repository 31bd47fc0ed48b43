WITH judged AS (
    SELECT r.*, CASE WHEN r.vehicle_id IS NULL THEN 'no_vehicle'
                     WHEN change_id IS NULL THEN 'not_logged'
                     WHEN s.vendor_code IS DISTINCT FROM r.vendor_code THEN 'other_vendor'
                     WHEN state IS DISTINCT FROM 'available' THEN 'not_available' END AS issue
    FROM $known_rides AS r LEFT JOIN $vehicle_spans AS s
        ON s.vehicle_id = r.vehicle_id AND changed_utc <= created_utc AND created_utc < coalesce(next_utc, 'infinity')
)
SELECT local_day AS dt, vendor_code, issue, count(*) AS rides, count(DISTINCT vehicle_id) AS vehicles,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS price
FROM judged
WHERE issue IS NOT NULL
GROUP BY ALL
