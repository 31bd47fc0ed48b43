SELECT payment_id, coalesce(bonus_before, 0)::DECIMAL(28, 2) AS bonus_before,
       (coalesce(debit_bonus, 0) + coalesce(debit_fiat, 0))::DECIMAL(28, 2) AS debit,
       (coalesce(credit_bonus, 0) + coalesce(credit_fiat, 0))::DECIMAL(28, 2) AS credit
FROM payments
