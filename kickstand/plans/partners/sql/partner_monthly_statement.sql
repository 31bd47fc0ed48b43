WITH days AS (
    SELECT dt, vendor_code, gmv_pass, sum(paid_rides) AS paid_rides, sum(gmv_rides) AS gmv_rides
    FROM $partner_kpis GROUP BY ALL
), revenue AS (
    SELECT CAST(date_trunc('month', dt) AS DATE) AS month_start, vendor_code,
           sum(paid_rides) AS paid_rides, sum(gmv_rides) AS gmv_rides, sum(gmv_pass) AS gmv_pass
    FROM days GROUP BY ALL
), fined AS (
    SELECT CAST(date_trunc('month', "Date"::DATE) AS DATE) AS month_start, Vendor AS vendor_code,
           sum(Transactions) AS fines, sum(Fine) AS fine, sum(GMV) AS fine_gmv, sum(Compensation) AS compensation
    FROM $fine_report GROUP BY ALL
)
SELECT month_start, vendor_code, company, inn,
       coalesce(paid_rides, 0)::BIGINT AS paid_rides,
       coalesce(COLUMNS(['gmv_rides', 'gmv_pass']), 0)::DECIMAL(28, 2),
       coalesce(fines, 0)::BIGINT AS fines,
       coalesce(COLUMNS(['fine', 'fine_gmv', 'compensation']), 0)::DECIMAL(28, 2)
FROM revenue
FULL JOIN fined USING (month_start, vendor_code)
LEFT JOIN orgs USING (vendor_code)
LEFT JOIN $vendor_tax_ids USING (vendor_oid)
