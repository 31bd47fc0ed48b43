-- The sheet under the report's column names and types.
SELECT report_date AS "Date", country AS Country, city AS City, vendor AS Vendor, company AS Company, inn AS INN,
       currency AS Currency, comment_text AS "Comment", n.n_transactions AS Transactions, n.n_users AS Users,
       n.fine AS Fine, n.gmv AS GMV, n.compensation AS Compensation
FROM report_history JOIN $sheet_numbers AS n USING (row_no)
