SELECT * FROM $distinct_fines WHERE debit > 0
