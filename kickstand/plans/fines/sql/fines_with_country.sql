SELECT culture, payment_id, coalesce(country_name, '') AS country_name
FROM $fines_with_country_code LEFT JOIN countries USING (country_code)
