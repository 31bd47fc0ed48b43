WITH amounts AS (
    SELECT 'metrics' AS extract_name, dt, vendor_code, gmv_rides AS amount
    FROM oper_metrics WHERE company_type = 'Franchise'
    UNION ALL
    SELECT 'passes', dt, vendor_code, gmv_pass FROM minute_pass
    UNION ALL
    SELECT 'fines', (created_utc + INTERVAL 3 HOUR)::DATE, vendor_code,
           coalesce(debit_bonus, 0) + coalesce(debit_fiat, 0)
    FROM payments WHERE comment_text LIKE '%штраф%'
)
SELECT extract_name, dt, vendor_code, count(*) AS source_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM amounts
WHERE dt IN ('2024-11-14', '2024-11-15')
GROUP BY ALL
