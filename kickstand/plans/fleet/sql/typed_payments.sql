-- Each payment once, with its details or nulls.
SELECT * FROM $distinct_payments LEFT JOIN (SELECT DISTINCT * FROM payment_details) USING (payment_id)
