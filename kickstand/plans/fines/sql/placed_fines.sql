-- Of the fines that have a listed vendor and an earlier ride, the latest of each account and day.
SELECT f.*, city
FROM $distinct_fines AS f
JOIN orgs USING (vendor_code)
JOIN $payments_asof_ride USING (payment_id, account_id)
QUALIFY row_number() OVER (PARTITION BY account_id, local_day ORDER BY created_utc DESC, payment_id DESC) = 1
