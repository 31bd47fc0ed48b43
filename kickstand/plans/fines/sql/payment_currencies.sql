SELECT payment_id, coalesce(debit_culture, credit_culture) AS culture FROM payments
