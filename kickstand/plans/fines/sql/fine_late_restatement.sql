WITH loaded_in_time AS (
    SELECT *, local_day + INTERVAL 29 HOUR AS run_utc
    FROM $distinct_fines JOIN orgs USING (vendor_code)
    WHERE loaded_utc < run_utc
), last_ride AS (
    SELECT f.payment_id, max(r.created_utc) AS ride_utc
    FROM loaded_in_time AS f JOIN $rides_in_known_cities AS r USING (account_id)
    WHERE r.created_utc < f.created_utc AND r.loaded_utc < f.run_utc
    GROUP BY f.payment_id
), placed_in_time AS (
    SELECT f.*, r.city
    FROM loaded_in_time AS f
    JOIN last_ride USING (payment_id)
    JOIN $rides_in_known_cities AS r
        ON r.account_id = f.account_id AND r.created_utc = ride_utc AND r.loaded_utc < f.run_utc
    QUALIFY row_number() OVER (
        PARTITION BY f.account_id, f.local_day ORDER BY f.created_utc DESC, f.payment_id DESC, r.city_id DESC
    ) = 1
), earlier AS (
    SELECT [CAST(local_day AS VARCHAR), city, vendor_code, culture, comment_text] AS report_key,
           count(*) AS Transactions, sum(debit)::DECIMAL(28, 2) AS Fine, sum(covered)::DECIMAL(28, 2) AS GMV,
           sum(credit)::DECIMAL(28, 2) AS Compensation
    FROM placed_in_time JOIN $documented_vendors USING (vendor_code)
    GROUP BY ALL
), later AS (
    SELECT ["Date", City, Vendor, Currency, "Comment"] AS report_key, Transactions, Fine, GMV, Compensation
    FROM $fine_report
)
SELECT report_key[1] AS "Date", report_key[2] AS City, report_key[3] AS Vendor, report_key[4] AS Currency,
       report_key[5] AS "Comment",
       CASE WHEN o.Fine IS NULL THEN 'insert' WHEN n.Fine IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.Transactions AS old_transactions, n.Transactions AS new_transactions, o.Fine AS old_fine, n.Fine AS new_fine,
       o.GMV AS old_gmv, n.GMV AS new_gmv, o.Compensation AS old_compensation, n.Compensation AS new_compensation
FROM earlier AS o FULL JOIN later AS n USING (report_key)
WHERE (o.Transactions, o.Fine, o.GMV, o.Compensation) IS DISTINCT FROM (n.Transactions, n.Fine, n.GMV, n.Compensation)
