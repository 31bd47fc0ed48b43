SELECT month_start, company,
       row_number() OVER (PARTITION BY month_start, company ORDER BY sum(debit) DESC, wording)::INTEGER AS place,
       wording AS reason, count(*) AS charges, sum(debit)::DECIMAL(28, 2) AS fine,
       sum(debit)::DOUBLE / (sum(sum(debit)) OVER (PARTITION BY month_start, company))::DOUBLE AS share
FROM $worded_fines JOIN orgs USING (vendor_code)
WHERE debit > 0
GROUP BY month_start, company, wording
QUALIFY place <= 5
