SELECT * REPLACE (
    bonus_before::DOUBLE AS bonus_before, debit_bonus::DOUBLE AS debit_bonus, debit_fiat::DOUBLE AS debit_fiat,
    credit_bonus::DOUBLE AS credit_bonus, credit_fiat::DOUBLE AS credit_fiat
)
FROM payments
