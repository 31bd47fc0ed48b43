SELECT local_day AS dt, vendor_code, sum(debit - credit)::DECIMAL(28, 2) AS gmv_pass,
       count(*) FILTER (debit > credit) AS passes_sold, count(*) FILTER (debit < credit) AS passes_refunded,
       count(DISTINCT account_id) FILTER (debit > credit) AS buyers
FROM $typed_payments
WHERE payment_type = 'pass'
GROUP BY ALL
