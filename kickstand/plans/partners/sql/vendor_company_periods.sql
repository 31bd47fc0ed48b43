WITH owners AS (
    SELECT vendor_code, dt, company
    FROM oper_metrics
    WHERE vendor_code IS NOT NULL AND company IS NOT NULL
    GROUP BY vendor_code, dt, company
    QUALIFY row_number() OVER (PARTITION BY vendor_code, dt ORDER BY coalesce(sum(fleet_total), 0) DESC, company) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY vendor_code ORDER BY dt)
                  - row_number() OVER (PARTITION BY vendor_code, company ORDER BY dt) AS run
    FROM owners
)
SELECT vendor_code, min(dt) AS valid_from, lead(min(dt)) OVER (PARTITION BY vendor_code ORDER BY min(dt)) AS valid_to,
       company, count(*) AS reported_days
FROM runs
GROUP BY vendor_code, company, run
