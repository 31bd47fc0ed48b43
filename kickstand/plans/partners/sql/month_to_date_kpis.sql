WITH pairs AS (
    SELECT k.dt, k.company, k.vendor_code, k.gmv_total, o.dt AS other_day, o.gmv_total AS other_gmv,
           date_diff('month', o.dt, k.dt) AS months_back
    FROM $partner_kpis AS k JOIN $partner_kpis AS o USING (company, vendor_code)
)
SELECT dt, company, vendor_code, gmv_total,
       sum(if(months_back = 0 AND other_day <= dt, other_gmv, 0))::DECIMAL(28, 2) AS gmv_this_month,
       sum(if(months_back = 0 AND day(other_day) <= 15, other_gmv, 0))::DECIMAL(28, 2) AS gmv_half_month,
       sum(if(months_back = 1, other_gmv, 0))::DECIMAL(28, 2) AS gmv_last_month,
       gmv_this_month::DOUBLE / nullif(gmv_last_month, 0)::DOUBLE AS share_of_last_month
FROM pairs
GROUP BY dt, company, vendor_code, gmv_total
