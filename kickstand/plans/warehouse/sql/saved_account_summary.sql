SELECT account_id, count(*) AS payments, sum(debit)::DECIMAL(28, 2) AS debit
FROM $distinct_payments
WHERE account_id IS NOT NULL
GROUP BY account_id
