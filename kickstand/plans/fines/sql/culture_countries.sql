SELECT culture, country_name FROM currencies JOIN countries USING (country_code)
