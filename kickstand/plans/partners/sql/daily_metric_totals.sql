SELECT dt, coalesce(company, '0') AS company, coalesce(vendor_code, '0') AS vendor_code,
       coalesce(sum(COLUMNS(['fleet_total', 'fleet_work', 'fleet_avail', 'active_users', 'paid_rides'])), 0)::BIGINT,
       coalesce(sum(COLUMNS(['gmv_rides', 'cash', 'paid_bonus', 'free_bonus'])), 0)::DECIMAL(28, 2)
FROM $franchise_metrics
GROUP BY 1, 2, 3
