-- Pass revenue per vendor.
SELECT vendor_code, count(*) AS source_rows, CAST(coalesce(sum(gmv_pass), 0) AS DECIMAL(28, 2)) AS amount
FROM {minute_pass}
WHERE dt >= :start_day AND dt < :end_day
GROUP BY vendor_code
