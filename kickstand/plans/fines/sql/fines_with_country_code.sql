SELECT culture, payment_id, country_code FROM $distinct_fines LEFT JOIN currencies USING (culture)
