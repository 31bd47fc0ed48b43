-- Fines per vendor. The bounds are moved to UTC, so that the filter reaches the files.
SELECT vendor_code, count(*) AS source_rows,
       CAST(sum(coalesce(debit_bonus, 0) + coalesce(debit_fiat, 0)) AS DECIMAL(28, 2)) AS amount
FROM {payments}
WHERE contains(comment_text, 'штраф')
  AND created_utc >= CAST(:start_day AS TIMESTAMP_NTZ) - INTERVAL 3 HOURS
  AND created_utc < CAST(:end_day AS TIMESTAMP_NTZ) - INTERVAL 3 HOURS
GROUP BY vendor_code
