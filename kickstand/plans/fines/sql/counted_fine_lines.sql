SELECT CAST(local_day AS VARCHAR) AS "Date", coalesce(country_name, '') AS Country, city AS City,
       vendor_code AS Vendor, company AS Company, inn AS INN, culture AS Currency, comment_text AS "Comment",
       1::BIGINT AS Transactions, 1::BIGINT AS Users, debit AS Fine, covered AS GMV, credit AS Compensation
FROM $placed_fines
JOIN $documented_vendors USING (vendor_code)
LEFT JOIN $culture_countries USING (culture)
