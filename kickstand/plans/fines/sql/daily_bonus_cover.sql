SELECT local_day, vendor_code, sum(covered)::DECIMAL(28, 2) AS gmv FROM $distinct_fines GROUP BY ALL
