SELECT CAST(local_day AS VARCHAR) AS "Date", coalesce(country_name, '') AS Country, city AS City,
       vendor_code AS Vendor, company AS Company, inn AS INN, culture AS Currency, comment_text AS "Comment",
       count(*) AS Transactions, count(DISTINCT account_id) AS Users, sum(debit)::DECIMAL(28, 2) AS Fine,
       sum(covered)::DECIMAL(28, 2) AS GMV, sum(credit)::DECIMAL(28, 2) AS Compensation
FROM $distinct_payments
JOIN $payments_asof_ride USING (payment_id, account_id)
JOIN $documented_vendors USING (vendor_code)
LEFT JOIN $culture_countries USING (culture)
WHERE is_fine_in_any_case
GROUP BY ALL
