WITH periods(anchor, period_name, first_day, last_day) AS (VALUES
    (DATE '2024-10-10', 'this_month', DATE '2024-10-01', DATE '2024-10-10'),
    (DATE '2024-10-10', 'last_month', DATE '2024-09-01', DATE '2024-09-30'),
    (DATE '2024-10-10', 'half_month', DATE '2024-10-01', DATE '2024-10-15'),
    (DATE '2024-11-20', 'this_month', DATE '2024-11-01', DATE '2024-11-20'),
    (DATE '2024-11-20', 'last_month', DATE '2024-10-01', DATE '2024-10-31'),
    (DATE '2024-11-20', 'half_month', DATE '2024-11-01', DATE '2024-11-15')
)
SELECT anchor, period_name, vendor_code, first_day, last_day, count(*) AS payments,
       count(DISTINCT account_id) AS accounts, sum(debit)::DECIMAL(28, 2) AS debit,
       sum(credit)::DECIMAL(28, 2) AS credit
FROM $distinct_payments JOIN periods ON local_day BETWEEN first_day AND last_day
GROUP BY ALL
