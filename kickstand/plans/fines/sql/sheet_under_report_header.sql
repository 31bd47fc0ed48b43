SELECT report_date AS "Date", country AS Country, city AS City, vendor AS Vendor, company AS Company, inn AS INN,
       currency AS Currency, comment_text AS "Comment", n_transactions AS Transactions, n_users AS Users,
       fine AS Fine, gmv AS GMV, compensation AS Compensation
FROM report_history
