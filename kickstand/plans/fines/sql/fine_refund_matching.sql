SELECT r.payment_id AS refund_id, r.account_id, r.credit,
       c.payment_id AS charge_id, c.created_utc AS charge_utc, c.debit AS charge_debit,
       CASE WHEN c.debit = r.credit THEN 'full' WHEN c.debit > r.credit THEN 'partial' ELSE 'unmatched' END AS kind
FROM $distinct_fines AS r
LEFT JOIN $charged_fines AS c
    ON c.account_id = r.account_id AND c.vendor_code = r.vendor_code AND c.debit >= r.credit
    AND c.created_utc < r.created_utc AND c.created_utc >= r.created_utc - INTERVAL 30 DAY
WHERE r.credit > 0
QUALIFY row_number() OVER (PARTITION BY r.payment_id ORDER BY c.created_utc DESC, c.payment_id DESC) = 1
