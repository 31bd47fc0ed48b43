SELECT dt, vendor_code, coalesce(sum(gmv_pass), 0)::DECIMAL(28, 2) AS gmv_pass
FROM minute_pass
WHERE vendor_code IS NOT NULL
GROUP BY ALL
