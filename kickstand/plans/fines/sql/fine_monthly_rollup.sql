SELECT CASE grouping(month_start, company, vendor_code)
           WHEN 0 THEN 'vendor' WHEN 1 THEN 'company' WHEN 3 THEN 'month' ELSE 'total'
       END AS level,
       month_start, company, vendor_code, count(*) AS fines, count(DISTINCT account_id) AS users,
       sum(debit)::DECIMAL(28, 2) AS fine, sum(covered)::DECIMAL(28, 2) AS gmv,
       sum(credit)::DECIMAL(28, 2) AS compensation
FROM $distinct_fines JOIN orgs USING (vendor_code)
GROUP BY ROLLUP (month_start, company, vendor_code)
HAVING count(*) > 0
