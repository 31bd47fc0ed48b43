SELECT "Date", Country, City, Vendor, Company, INN, Currency, "Comment",
       count(*) AS Transactions, count(*) AS Users, sum(Fine)::DECIMAL(28, 2) AS Fine,
       sum(GMV)::DECIMAL(28, 2) AS GMV, sum(Compensation)::DECIMAL(28, 2) AS Compensation
FROM $counted_fine_lines
GROUP BY ALL
