SELECT vendor_code, dt, coalesce(sum(gmv_rides), 0)::DECIMAL(28, 2) AS gmv_rides,
       coalesce(sum(paid_rides), 0) AS paid_rides, coalesce(sum(fleet_avail), 0) AS fleet_avail
FROM $franchise_metrics
WHERE vendor_code IS NOT NULL
GROUP BY ALL
