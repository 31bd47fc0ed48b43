WITH pairs AS (
    SELECT k.dt, k.company, k.vendor_code, k.dt - o.dt < 7 AS is_current,
           o.gmv_total, o.paid_rides, o.fleet_avail, o.fleet_work
    FROM $partner_kpis AS k JOIN $partner_kpis AS o USING (company, vendor_code)
    WHERE k.dt - o.dt BETWEEN 0 AND 13
)
SELECT dt, company, vendor_code, count(*) FILTER (is_current) AS days_7d,
       (sum(gmv_total) FILTER (is_current))::DECIMAL(28, 2) AS gmv_7d,
       (sum(gmv_total) FILTER (NOT is_current))::DECIMAL(28, 2) AS gmv_previous_7d,
       CASE WHEN gmv_previous_7d > 0 THEN (gmv_7d - gmv_previous_7d)::DOUBLE / gmv_previous_7d::DOUBLE END AS growth,
       sum(paid_rides) FILTER (is_current) / nullif(sum(fleet_work) FILTER (is_current), 0) AS rides_by_oper_7d,
       sum(fleet_avail) FILTER (is_current) / nullif(sum(fleet_work) FILTER (is_current), 0) AS avail_by_oper_7d
FROM pairs
GROUP BY dt, company, vendor_code
