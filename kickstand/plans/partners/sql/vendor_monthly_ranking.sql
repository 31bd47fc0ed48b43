WITH months AS (
    SELECT CAST(date_trunc('month', dt) AS DATE) AS month_start, company, vendor_code,
           sum(gmv_total)::DECIMAL(28, 2) AS gmv_total, sum(fleet_work)::BIGINT AS vehicle_days
    FROM $partner_kpis WHERE vendor_code <> '0' GROUP BY ALL HAVING vehicle_days > 0
), valued AS (
    SELECT *, (sign(gmv_total) * ((abs(gmv_total * 200)::HUGEINT + vehicle_days) // (2 * vehicle_days)) * 0.01)
                  ::DECIMAL(28, 2) AS gmv_by_oper
    FROM months
)
SELECT *,
       rank() OVER (PARTITION BY month_start ORDER BY gmv_by_oper DESC) AS network_rank,
       rank() OVER (PARTITION BY month_start, company ORDER BY gmv_by_oper DESC) AS company_rank,
       (rank() OVER (PARTITION BY month_start ORDER BY gmv_by_oper) - 1) / count(*) OVER (PARTITION BY month_start)
           AS share_below
FROM valued
