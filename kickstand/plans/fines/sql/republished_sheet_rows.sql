-- The sheet as the daily job reads it: a number may have any length that fits its column.
WITH plain AS (
    SELECT * EXCLUDE (n_transactions, n_users, fine, gmv, compensation),
           replace(replace(COLUMNS('^(n_transactions|n_users|fine|gmv|compensation)'), chr(160), ''), ',', '.')
    FROM report_history
), typed AS (
    SELECT * EXCLUDE (n_transactions, n_users, fine, gmv, compensation),
           TRY_CAST(regexp_extract(COLUMNS('^n_'), '\A-?[0-9]+(\.0{1,15})?\z') AS BIGINT),
           TRY_CAST(
               regexp_extract(COLUMNS('^(fine|gmv|compensation)'), '\A-?[0-9]+(\.[0-9]{1,15})?\z') AS DECIMAL(28, 2)
           )
    FROM plain
)
SELECT report_date AS "Date", country AS Country, city AS City, vendor AS Vendor, company AS Company, inn AS INN,
       currency AS Currency, comment_text AS "Comment", n_transactions AS Transactions, n_users AS Users,
       fine AS Fine, gmv AS GMV, compensation AS Compensation
FROM typed
