SELECT * FROM $distinct_payments WHERE is_fine
