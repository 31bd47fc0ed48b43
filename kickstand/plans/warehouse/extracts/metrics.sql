-- Ride revenue per vendor.
SELECT vendor_code, count(*) AS source_rows, CAST(coalesce(sum(gmv_rides), 0) AS DECIMAL(28, 2)) AS amount
FROM {oper_metrics}
WHERE dt >= :start_day AND dt < :end_day AND company_type IN (:company_types)
GROUP BY vendor_code
