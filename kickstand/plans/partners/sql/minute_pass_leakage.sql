WITH sales AS (
    SELECT dt, vendor_code, count(*) AS sale_rows, coalesce(sum(gmv_pass), 0)::DECIMAL(28, 2) AS sold
    FROM minute_pass GROUP BY ALL
), listings AS (
    SELECT dt, vendor_code, count(*) FILTER (company_type = 'Franchise') AS franchises
    FROM (SELECT DISTINCT dt, vendor_code, company, company_type FROM oper_metrics) GROUP BY ALL
)
SELECT sales.*, coalesce(franchises, 0) AS companies, (sold * companies::INTEGER)::DECIMAL(28, 2) AS shown,
       CASE WHEN companies > 1 THEN 'repeated'
            WHEN vendor_code IS NULL THEN 'no_vendor'
            WHEN franchises = 0 THEN 'other_type'
            ELSE 'no_metrics'
       END AS issue
FROM sales LEFT JOIN listings USING (dt, vendor_code)
WHERE companies <> 1
