SELECT account_id, local_day, payment_id, created_utc
FROM $distinct_fines JOIN orgs USING (vendor_code)
WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, local_day ORDER BY created_utc DESC, payment_id DESC) = 1
