SELECT payment_id, account_id, lag(payment_id) OVER ledger AS previous_id, bonus_before,
       (lag(bonus_before + coalesce(credit_bonus, 0) - coalesce(debit_bonus, 0)) OVER ledger)::DECIMAL(28, 2)
           AS expected,
       (bonus_before - expected)::DECIMAL(28, 2) AS gap
FROM $distinct_payments
WHERE account_id IS NOT NULL
WINDOW ledger AS (PARTITION BY account_id ORDER BY created_utc, payment_id)
QUALIFY gap <> 0
