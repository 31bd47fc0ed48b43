-- Each wallet is stepped through one payment at a time.
WITH RECURSIVE ledger AS MATERIALIZED (
    SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY created_utc, payment_id) AS step,
           coalesce(bonus_before, 0) AS recorded, coalesce(credit_bonus, 0) AS paid_in, greatest(debit, 0) AS asked,
           is_fine
    FROM $distinct_payments
    WHERE account_id IS NOT NULL
), wallet AS (
    SELECT account_id, 0::BIGINT AS step, false AS is_fine, 0::DECIMAL(28, 2) AS paid,
           recorded::DECIMAL(28, 2) AS balance
    FROM ledger WHERE step = 1
    UNION ALL
    SELECT l.account_id, l.step, l.is_fine, least(greatest(balance + paid_in, 0), asked),
           greatest(balance + paid_in, 0) - least(greatest(balance + paid_in, 0), asked)
    FROM wallet AS w JOIN ledger AS l ON l.account_id = w.account_id AND l.step = w.step + 1
)
SELECT account_id, max(step) AS payments, arg_max(balance, step) AS closing_balance,
       sum(paid)::DECIMAL(28, 2) AS covered, coalesce(sum(paid) FILTER (is_fine), 0)::DECIMAL(28, 2) AS fine_covered
FROM wallet
GROUP BY account_id
