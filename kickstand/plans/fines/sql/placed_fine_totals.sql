SELECT local_day, city, vendor_code, culture, comment_text,
       count(DISTINCT payment_id) AS transactions, count(DISTINCT account_id) AS users,
       sum(debit)::DECIMAL(28, 2) AS fine, sum(covered)::DECIMAL(28, 2) AS gmv,
       sum(credit)::DECIMAL(28, 2) AS compensation
FROM $placed_fines
GROUP BY ALL
